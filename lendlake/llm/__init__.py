"""Preparation of text corpora for language-model training: cleaning, de-duplication, mixing,
search and tokenizing of documents, pages, conversations and embeddings."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job: workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""SentencePiece encoding and decoding through a table of distinct chunks.

When no vocabulary piece crosses from a word into the next whitespace marker, a text's
segmentation is the concatenation of the segmentations of its marked words.  Each task therefore
keeps a table from distinct marked words to their ids, asks the library only for words that the
table lacks, and joins the ids back by position.  No shuffle is needed, a retried task rebuilds
its table from its own rows, and the table is emptied once it holds ``TABLE_ENTRIES`` chunks.

Null texts count as empty and have no ids.  Ids and texts of any length pass whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A marker run with the word behind it, a word that no marker precedes, or a line end.
CHUNK = re.compile("[ ▁]+[^ ▁\n]*|[^ ▁\n]+|\n")
TABLE_ENTRIES = 500_000
#: Serialized ``normalizer_spec { add_dummy_prefix: false }``.  Appended to a model it overrides
#: that one setting, since repeated messages of a protocol buffer are merged.
NO_PREFIX = b"\x1a\x02\x18\x00"


def check_chunks(model) -> None:
    """Raise ValueError if a piece may cross a chunk boundary or the model rewrites its input."""
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if "\n" in piece or re.search("[^▁]▁", piece):
            raise ValueError(f"piece {i} crosses a chunk boundary")
    probe = "ﬁ Å  x\t"
    if model.normalize(probe).replace("▁", " ") not in (probe, f" {probe}"):
        raise ValueError("the model normalizes its input; chunks of raw text would differ")


class ChunkTable(dict):
    """Distinct chunk -> its ids as int32 bytes, filled on first use."""

    def __init__(self, model_bytes: bytes):
        import sentencepiece

        whole = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        check_chunks(whole)
        self.prefix = " " if whole.encode("a") != sentencepiece.SentencePieceProcessor(model_proto=model_bytes + NO_PREFIX).encode("a") else ""
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes + NO_PREFIX)

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = np.array(self.model.encode(chunk), dtype=np.int32).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, CHUNK.findall(self.prefix + text))) if text else b""


def model_bytes(path: str) -> bytes:
    """The model file, read on the driver once; vocabulary files are a few hundred kB."""
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``df`` with the column ``ids`` (array of int): the pieces of each whole text.

    Equals the library's ``encode`` without begin and end ids.  An existing column of that name
    is replaced."""
    model = df.sparkSession.sparkContext.broadcast(model_bytes(model_path))
    kept = [f for f in df.schema.fields if f.name != ids]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ChunkTable(model.value)
        for batch in batches:
            found = [chunks.encode(x.as_py()) for x in batch.column(text)]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), lists], [*(f.name for f in kept), ids])
            if len(chunks) > TABLE_ENTRIES:
                chunks.clear()

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the column ``text``: the library's decoding of each id list; null for null."""
    model = df.sparkSession.sparkContext.broadcast(model_bytes(model_path))
    kept = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            made = [pieces.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(made, pa.string())], [*(f.name for f in kept), text])

    return df.mapInArrow(run, schema)

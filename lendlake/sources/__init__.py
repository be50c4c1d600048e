"""Sources and sinks: feed schemas, readers, typed ingest."""

from lendlake.sources.catalog import Feeds, read_feed
from lendlake.sources.schemas import FEEDS, PRIMARY_KEYS, REQUIRED_COLUMNS, schema_of

__all__ = ["Feeds", "read_feed", "FEEDS", "PRIMARY_KEYS", "REQUIRED_COLUMNS", "schema_of"]

"""Small feeds made up for tests: only the columns that matter are given, all others are null."""

from lendlake.sources.catalog import Feeds
from lendlake.sources.schemas import schema_of


def rows(spark, feed, *given):
    schema = schema_of(feed)
    unknown = {k for r in given for k in r} - set(schema.names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in given], schema)


class MadeUpFeeds(Feeds):
    """``MadeUpFeeds(spark, loan_master=[{...}])``; feeds that aren't given are empty."""

    def __init__(self, spark, **given):
        super().__init__(spark, "")
        self.given = given

    def __getattr__(self, feed):
        return rows(self.spark, feed, *self.given.get(feed, []))

"""Writing corrections so that each client can be sent its own rows and no others."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_by_client(corrections: DataFrame, path: str) -> DataFrame:
    """Write one folder per client, ``client=<code>``, and return the rows as written.

    A client with many rows gets several files, one with few gets one.
    """
    corrections.hint("rebalance", "client").write.partitionBy("client").parquet(path)
    # With a schema, codes such as 0012 stay text.
    return corrections.sparkSession.read.schema(corrections.schema).parquet(path).select(corrections.columns)

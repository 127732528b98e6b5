"""Copying the staging, audit and error tables into a relational database.

Spark's JDBC source writes each table in parallel (one connection per
partition, batched inserts) and reads it back partitioned by upload_id, so
neither direction passes through the driver. Text columns are declared to
hold 4,000 characters; the caller supplies the URL and credentials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TEXT_TYPE = "VARCHAR(4000)"


def _column_types(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {TEXT_TYPE}" for f in df.schema.fields if isinstance(f.dataType, StringType))


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite",
                batch_size: int = 10000, partitions: int | None = None) -> None:
    w = df.write.mode(mode).option("batchsize", batch_size)
    types = _column_types(df)
    if types:
        w = w.option("createTableColumnTypes", types)
    if partitions:
        w = w.option("numPartitions", partitions)
    w.jdbc(url, table, properties=properties)


def read_table(spark: SparkSession, url: str, table: str, properties: dict, bounds: tuple[int, int] | None = None,
               partitions: int = 8) -> DataFrame:
    """Read a table back, split on upload_id when its range is given."""
    if bounds:
        return spark.read.jdbc(url, table, column="upload_id", lowerBound=bounds[0], upperBound=bounds[1] + 1,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def export_tables_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict) -> DataFrame:
    """Write every table, read it back and compare as multisets.

    Returns one row per table: table_name, rows_written, rows_read. A read
    back that differs from its source (rows missing, added or altered) is
    an error naming the table.
    """
    out = []
    for name, df in tables.items():
        write_table(df, url, name, properties)
        r = df.agg(F.min("upload_id"), F.max("upload_id")).first()
        back = read_table(spark, url, name, properties, (r[0], r[1]) if r[0] is not None else None)
        back = back.select(*[F.col(c).cast(t) for c, t in df.dtypes])
        if back.exceptAll(df).limit(1).count() or df.exceptAll(back).limit(1).count():
            raise ValueError(f"table {name} read back differs from its source")
        out.append((name, df.count(), back.count()))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint")

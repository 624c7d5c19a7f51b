"""Database sources and sinks over JDBC.

The relational job can take its source relations from a database query and
load ``orders_clean`` and its summaries into a database.  Reads split on a
numeric column into parallel range queries; writes drop and recreate each
destination table with declared column types and insert from every
partition in parallel, so a rerun after a stop replaces the table and never
appends to it.  Connection options (URL, user, password, driver) are
arguments, never constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    options: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """The result of ``query``, split into ``partitions`` range queries on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if partition_column and bounds:
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def replace_db_table(
    df: DataFrame,
    url: str,
    table: str,
    options: dict[str, str],
    writers: int | None = None,
    batch_size: int = 10000,
) -> None:
    """Drop and recreate ``table``, then insert from every partition of ``df``.

    ``writers`` bounds the number of connections at once, where the database needs that.
    """
    (
        (df.coalesce(writers) if writers else df)
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .options(**options)
        .save()
    )


def load_relational_outputs(
    tables: dict[str, DataFrame], url: str, options: dict[str, str], writers: int | None = None
) -> None:
    """Replace each named destination table (``orders_clean`` and the summaries)."""
    for name, df in tables.items():
        replace_db_table(df, url, name, options, writers)


def read_db_table(spark: SparkSession, url: str, table: str, options: dict[str, str]) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    return reader.option("preferTimestampNTZ", "true").options(**options).load()

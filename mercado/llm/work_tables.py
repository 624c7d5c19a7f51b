"""Tables that an operator writes between its steps, in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.runtime import new_run_dir

BYTES_PER_BUCKET = 64 << 20


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write df to the shared work folder and read it back.

    That cuts its lineage: later steps survive lost executors without repeating
    the earlier ones.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(texts: DataFrame, column: str) -> int:
    """How many buckets to split work over a text column into, so that each fits a task."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_BUCKET))

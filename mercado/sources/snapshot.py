"""JSON snapshots that hand a table from one stage to the next.

A snapshot is written as JSON files and read back with the declared schema,
so no type is re-inferred: whole-valued doubles stay doubles, all-digit text
stays text, and timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Six fraction digits on both sides; the default format keeps only milliseconds.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_OPTIONS = {
    "timestampNTZFormat": _TS_FORMAT,
    "timestampFormat": _TS_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
}


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines at ``path``, replacing an earlier snapshot."""
    df.write.mode("overwrite").options(**_OPTIONS).json(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot back with its declared schema; a malformed line raises."""
    return spark.read.schema(schema).options(mode="FAILFAST", **_OPTIONS).json(path)


def round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a snapshot of ``df`` and return it as read back."""
    write_snapshot(df, path)
    return read_snapshot(spark, path, df.schema)

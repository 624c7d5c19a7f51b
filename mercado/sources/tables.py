"""Parquet scans and table replacement.

Sources are read with their declared schemas so Catalyst prunes columns and
pushes filters into the Parquet scan.  Published tables are replaced, never
appended, so rerunning a job after a stop leaves one copy of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercado import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan source relation ``name`` from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), schemas.SOURCES[name])


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` at ``path``, replacing rows and schema of any earlier table there."""
    df.write.mode("overwrite").parquet(path)

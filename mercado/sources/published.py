"""Tables that are published together, and replaced all at once.

Every load writes its tables into a version folder of its own.  Which version readers see
is the last row of the small ``versions`` table beside them, appended when the version is
complete.  A load that stops at any point before that leaves the earlier tables readable,
and every row is written once.

Older versions stay where they are, for readers that still use them; remove them with the
storage's own retention rules.  One job at a time publishes to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

VERSION = "number long, folder string"


def read_log(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All rows of a log table in order of their ``number``; none if there is no table yet."""
    try:
        rows = spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(rows, key=lambda r: r["number"])


def append_log(spark: SparkSession, path: str, schema: str, log: list[Row], *values) -> None:
    """Append one row after those of ``log``, as last read; it appears whole or not at all."""
    row = (log[-1]["number"] + 1 if log else 0, *values)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def new_version(root: str) -> str:
    """A folder for the next version's tables, which no reader sees yet."""
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"


def switch_version(spark: SparkSession, root: str, folder: str) -> None:
    """Let readers see the tables in ``folder`` from now on."""
    versions = f"{root.rstrip('/')}/versions"
    append_log(spark, versions, VERSION, read_log(spark, versions, VERSION), folder.rsplit("/", 1)[1])


def published_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the version that readers see, or None before the first."""
    log = read_log(spark, f"{root.rstrip('/')}/versions", VERSION)
    return f"{root.rstrip('/')}/{log[-1]['folder']}" if log else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as last published below ``root``."""
    folder = published_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published in {root}")
    return spark.read.parquet(f"{folder}/{name}")


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the tables below ``root`` by ``df`` as table ``name``; returns it as read back."""
    folder = new_version(root)
    df.write.parquet(f"{folder}/{name}")
    switch_version(df.sparkSession, root, folder)
    return read_published(df.sparkSession, root, name)

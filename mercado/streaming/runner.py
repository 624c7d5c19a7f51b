"""Stream sources, run folders and triggers shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mercado import schemas
from mercado.runtime import new_run_dir


def stream_location(folder: str, name: str) -> str:
    """Glob of table ``name`` in ``folder``: one Parquet file, or a folder that files land in.

    A file stream source needs a folder or a glob; the glob matches the table
    whichever way it is stored.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession,
    location: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files at ``location`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def read_source_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Source relation ``name`` of ``folder`` as a stream."""
    return read_stream(spark, stream_location(folder, name), schemas.SOURCES[name], max_files_per_trigger)


@dataclass
class StreamRun:
    """Folder of one streaming job: its sink tables and checkpoints."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamRun:
        return cls(new_run_dir(spark, f"stream-{name}"))

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything that has landed, then stop; raise if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

"""Running a stream to completion over what has arrived, with a checkpoint.

Every streaming job here writes through ``foreachBatch`` into a stored table
with an idempotent merge, so a micro-batch replayed after a failure (Spark
replays the last uncommitted batch on restart) leaves the same result.  The
checkpoint lives in the shared folder, so a restarted query resumes where the
previous one stopped and each input file is processed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def stream_source(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything that has arrived since the last call with this
    ``checkpoint`` in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def landed_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing folder as a stream of ``path, length, modified_at, content``.

    Each file is picked up once (the checkpoint records which files were
    seen), however long the folder keeps growing.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    from pyspark.sql import functions as F

    return reader.load(folder).select("path", "length", F.col("modificationTime").alias("modified_at"), "content")

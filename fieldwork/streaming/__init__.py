"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a restart with
the same folder resumes where it stopped. Outputs are written either by the
exactly-once file sink or by ``foreachBatch`` writers keyed by the batch id,
so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.session import table_path
from fieldwork.sources.sinks import read_written, remove_version, version_path, versions
from fieldwork.sources.tables import SCHEMAS


def stream_files(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` as a stream, with a declared schema.

    ``max_files`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Rows of table ``name`` below ``root`` as a stream, whether it is stored as a file or as a folder of files."""
    folder, _, file = table_path(root, name).rpartition("/")
    # A stream reads folders only, unless the path is a pattern.
    return stream_files(spark, f"{folder}/[{file[0]}]{file[1:]}", SCHEMAS[name], max_files)


def stream_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Lines of the text files arriving in folder ``path`` as a stream, in a ``line`` column."""
    reader = spark.readStream if max_files is None else spark.readStream.option("maxFilesPerTrigger", max_files)
    return reader.text(path).withColumnRenamed("value", "line")


def newest_version(spark: SparkSession, folder: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """The newest complete version of a table kept in ``folder``, empty as long as it has none."""
    done = [v for v in versions(spark, folder) if below is None or v < below]
    return spark.read.schema(schema).parquet(version_path(folder, done[-1])) if done else spark.createDataFrame([], schema)


def version_writer(spark: SparkSession, folder: str, schema: T.StructType, fold: Callable[[DataFrame, DataFrame], DataFrame]):
    """``foreachBatch`` function that keeps a small table current without reading earlier rows again.

    ``fold`` makes the next version from the one before and the rows of a batch. A batch replayed after a
    restart starts from the same version again, so nothing counts twice. Of the versions written, two stay.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        fold(newest_version(spark, folder, schema, batch_id), batch).write.mode("overwrite").parquet(version_path(folder, batch_id))
        written.append(batch_id)
        while len(written) > 2:
            remove_version(spark, folder, written.pop(0))

    return write


def changelog_writer(out_dir: str):
    """``foreachBatch`` function appending each batch's updated rows under
    ``batch=<id>``; a replayed batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current table from a changelog: the row of the latest batch per key."""
    changes = read_written(spark, out_dir, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (
        changes.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*[f.name for f in schema.fields])
    )


def run_until_caught_up(query_writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()

"""Writers for job outputs.

All writers are idempotent for a given path (``overwrite``) unless they
are explicitly appending a report, so a rerun after a failure replaces the
output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.sources.tables import PUBLISHED_CSV, PUBLISHED_FILE_ROWS
from fieldwork.sources.text import lines_of


def write_delimited(df: DataFrame, path: str, sep: str = "\t", cols: Sequence[str] | None = None) -> None:
    """Headerless lines of separator-joined fields (key/value text output)."""
    lines_of(df, cols or df.columns, sep).write.mode("overwrite").text(path)


def write_tuples(df: DataFrame, path: str, cols: Sequence[str] | None = None) -> None:
    """Lines of the form ``(key,value)``."""
    body = lines_of(df, cols or df.columns, ",")
    body.select(F.concat(F.lit("("), "value", F.lit(")")).alias("value")).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """CSV with a header."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def write_published_csv(df: DataFrame, path: str, file_rows: int = PUBLISHED_FILE_ROWS) -> None:
    """Headered CSV that ``read_published_csv`` gives back unchanged, in files of at most ``file_rows`` rows."""
    df.write.option("header", True).option("maxRecordsPerFile", file_rows).options(**PUBLISHED_CSV).csv(path)


def append_report(df: DataFrame, path: str, sep: str = " ") -> None:
    """Append rows separated by ``sep``, with a header; fields containing the
    separator are quoted."""
    df.coalesce(1).write.mode("append").option("header", True).option("sep", sep).csv(path)


def write_sorted_shards(df: DataFrame, path: str, shard: str, key: str, fmt: str = "csv") -> None:
    """One output folder per shard value, each sorted by ``key``.

    A global range sort on (shard, key) spreads even a heavy shard over many
    tasks; within a shard folder the part files are in key order.
    """
    (
        df.orderBy(shard, key)
        .write.mode("overwrite")
        .partitionBy(shard)
        .option("header", True)
        .format(fmt)
        .save(path)
    )


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Parquet table partitioned by ``by``; reruns replace the whole table."""
    df.write.mode("overwrite").partitionBy(*by).parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table that a job writes, empty as long as nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written versions below ``folder``, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    done = [f.getPath() for f in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "version=*/_SUCCESS"))]
    return sorted(int(f.getParent().getName().removeprefix("version=")) for f in done)


def version_path(folder: str, number: int) -> str:
    return f"{folder}/version={number}"


def remove_version(spark: SparkSession, folder: str, number: int) -> None:
    """Delete a version; for callers that wrote it themselves in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(version_path(folder, number))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

"""Steps that several corpus operators share."""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import job_folder, table_path

LAST_ID = 2**63 - 1
ROW_KEY = ["__doc", "__tag"]
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of what is written within are removed as soon as it is written."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written table.

    Later steps then neither repeat the work nor depend on the executors that did it. The shuffle files
    of the work are removed as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark, job)}/table"
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, keys: list[str], job: str) -> DataFrame:
    """Write ``df`` once in buckets of ``keys``, so that joins on exactly these columns need not shuffle it again.

    Meant for keys with few rows each, as a bucket is read by one task. Spark knows buckets only of tables
    in its catalog; the entry there is dropped at once, which leaves the files in the shared folder.
    """
    spark, name = df.sparkSession, f"fieldwork_{uuid.uuid4().hex}"
    parts, path = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{job_folder(spark, job)}/table"
    try:
        with _shuffles_freed(spark):
            df.repartition(parts, *keys).write.format("parquet").bucketBy(parts, *keys).options(path=path, compression="zstd").saveAsTable(name)
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def free_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished steps, which stay until the driver collects its garbage."""
    gc.collect()
    time.sleep(1.5)  # Python tells the JVM about dropped objects once a second
    spark._jvm.System.gc()


def text_of(df: DataFrame) -> Column:
    return F.coalesce(df["text"], F.lit(""))


def row_key(df: DataFrame) -> list[Column]:
    """Two columns that identify a document: its id, and a hash of its text for tables that repeat ids.

    A missing id sorts after all others. Rows equal in both are one document.
    """
    return [
        F.coalesce(df["doc_id"].cast("long"), F.lit(LAST_ID)).alias("__doc"),
        F.xxhash64(text_of(df)).alias("__tag"),
    ]


def keyed_texts(docs: DataFrame) -> tuple[DataFrame, bool]:
    """``doc``, ``tag`` and ``text`` of every row, and whether the ids alone tell documents apart.

    ``tag`` is zero then, which costs nothing in a shuffle; else it is a hash of the text. A missing
    id sorts after all others.
    """
    doc, text = F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)).alias("doc"), text_of(docs).alias("text")
    unique = docs.select(doc).groupBy("doc").count().where("count > 1").isEmpty()
    return docs.select(doc, (F.lit(0).cast("long") if unique else F.xxhash64(text)).alias("tag"), text), unique

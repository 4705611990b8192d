"""Removal of repeated runs of lines, found through overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import ROW_KEY, row_key, table, text_of

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut later occurrences of every run of ``window`` lines that the table holds more than once.

    The occurrence in the smallest ``doc_id`` (there the earliest) stays; of all others the covered
    lines go, overlapping runs together. Returns the rows and columns of ``docs`` with the remaining
    text, and ``lines_removed``. Texts of fewer lines, empty and null ones stay as they are; a text
    of which nothing is left is empty. Rows equal in id and text count as one document, so they do
    not remove each other's lines.
    """
    lines = F.split(text_of(docs), "\n", -1)
    hashes = F.when(
        F.size("__lines") >= window,
        F.transform(
            F.sequence(F.lit(1), F.size("__lines") - window + 1),
            lambda i: F.xxhash64(*(F.element_at("__lines", (i + k).cast("int")) for k in range(window))),
        ),
    )
    windows = docs.select(*row_key(docs), lines.alias("__lines")).select(*ROW_KEY, F.posexplode(hashes).alias("pos", "hash"))
    here = F.struct(*ROW_KEY, "pos")
    repeated = (
        windows.groupBy("hash")
        .agg(F.min(here).alias("first"), F.max(here).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("hash", "first")
    )
    same = (F.col("first.__doc") == F.col("__doc")) & (F.col("first.__tag") == F.col("__tag"))
    # A run that overlaps its own first occurrence starts behind it.
    start = F.when(same, F.greatest("pos", F.col("first.pos") + window)).otherwise(F.col("pos"))
    covered = (
        windows.join(repeated, "hash")
        .where(here != F.col("first"))
        .select(*ROW_KEY, F.explode(F.sequence(start, F.col("pos") + window - 1)).alias("line"))
        .where(F.col("line") >= 0)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line").alias("__covered"))
    )
    kept = F.array_join(F.filter(F.split(F.col("text"), "\n", -1), lambda x, i: ~F.array_contains("__covered", i)), "\n")
    out = docs.withColumns(dict(zip(ROW_KEY, row_key(docs), strict=True))).join(covered, ROW_KEY, "left")
    return out.select(
        *(F.when(F.col("__covered").isNull(), F.col("text")).otherwise(kept).alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"),
        F.when(F.col("__covered").isNull(), 0).otherwise(F.size("__covered")).alias("lines_removed"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the runs of three lines that an earlier place holds."""
    return remove_repeated_lines(table(spark, root, "documents"))

"""Mean and deviation of n-gram volumes, kept current while files of raw lines arrive.

Only the number of values, their mean and their squared deviations are kept for each year and
substring. Those of new lines are merged into them, so no file is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.plans.ngrams import NEEDLES, needle_hits
from fieldwork.session import job_folder
from fieldwork.streaming import newest_version, run_until_caught_up, stream_table, version_writer

KEYS = ["year", "needle"]
MOMENTS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("needle", T.StringType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("avg_volumes", T.DoubleType()),
        T.StructField("deviations", T.DoubleType()),
    ]
)


def volume_moments(lines: DataFrame, needles: Sequence[str] = NEEDLES) -> DataFrame:
    """Number, mean and sum of squared deviations of the volumes per year and substring."""
    return needle_hits(lines, needles).groupBy(*KEYS).agg(
        F.count("volumes").alias("n_values"), F.avg("volumes").alias("avg_volumes"), (F.var_pop("volumes") * F.count("volumes")).alias("deviations")
    )


def merge_moments(before: DataFrame, new: DataFrame) -> DataFrame:
    """The moments of both together."""
    a, b = before.alias("a"), new.alias("b")
    value = lambda side, name: F.coalesce(F.col(f"{side}.{name}"), F.lit(0).cast(MOMENTS_SCHEMA[name].dataType))
    n = value("a", "n_values") + value("b", "n_values")
    share = value("b", "n_values") / n
    apart = value("b", "avg_volumes") - value("a", "avg_volumes")
    return a.join(b, KEYS, "full").select(
        *KEYS,
        n.alias("n_values"),
        (value("a", "avg_volumes") + apart * share).alias("avg_volumes"),
        (value("a", "deviations") + value("b", "deviations") + apart * apart * share * value("a", "n_values")).alias("deviations"),
    )


def run_ngram_statistics(spark: SparkSession, lines: DataFrame, folder: str, needles: Sequence[str] = NEEDLES) -> DataFrame:
    """Process the lines that have arrived; each batch publishes new figures below ``folder``/figures."""
    writer = version_writer(spark, f"{folder}/figures", MOMENTS_SCHEMA, lambda before, batch: merge_moments(before, volume_moments(batch, needles)))
    run_until_caught_up(lines.writeStream.foreachBatch(writer), f"{folder}/checkpoint")
    figures = newest_version(spark, f"{folder}/figures", MOMENTS_SCHEMA)
    return figures.select(*KEYS, "n_values", "avg_volumes", F.sqrt(F.col("deviations") / F.col("n_values")).alias("stddev_volumes"))


def stream_ngram_statistics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Volume statistics of all lines so far; a run with the same ``folder`` only reads what is new."""
    return run_ngram_statistics(spark, stream_table(spark, root, "ngram_lines"), folder or job_folder(spark, "stream_ngram_statistics"))

"""Streaming profit statistics per trade and ten-bar group.

Bars may arrive after later bars of the same trade; each arrival updates
its group's statistics, and each micro-batch publishes the groups it
changed. Exact repeats count each time, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from fieldwork.plans.bars import clean_bars
from fieldwork.session import job_folder
from fieldwork.streaming import changelog_writer, latest_rows, run_until_caught_up, stream_table

GROUP_STATS_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("bar_group", T.IntegerType()),
        T.StructField("profit_min", T.IntegerType()),
        T.StructField("profit_max", T.IntegerType()),
        T.StructField("profit_avg", T.DoubleType()),
        T.StructField("profit_sum", T.LongType()),
    ]
)


def group_stats_stream(bars: DataFrame) -> DataFrame:
    p = F.col("profit")
    return clean_bars(bars).groupBy("trade_id", "bar_group").agg(
        F.min(p).cast("int").alias("profit_min"),
        F.max(p).cast("int").alias("profit_max"),
        F.avg(p).cast("double").alias("profit_avg"),
        F.sum(p).cast("long").alias("profit_sum"),
    )


def run_bar_group_stats(spark: SparkSession, bars: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    run_until_caught_up(bar_group_stats_writer(bars, out_dir), checkpoint)
    return latest_rows(spark, out_dir, ["trade_id", "bar_group"], GROUP_STATS_SCHEMA)


def bar_group_stats_writer(bars: DataFrame, out_dir: str) -> DataStreamWriter:
    """Live group statistics as a stream writer publishing changed groups per batch."""
    return group_stats_stream(bars).writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))


def stream_bar_group_stats(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "stream_bar_group_stats")
    bars = stream_table(spark, root, "trade_bars")
    return run_bar_group_stats(spark, bars, f"{folder}/stats", f"{folder}/checkpoint")

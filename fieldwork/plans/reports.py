"""All incident reports of one run, as the text lines in which they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import next_integer
from fieldwork.plans.eras import annual_counts, era_average_by
from fieldwork.plans.incidents import arrests_by, monthly_average, top_block_prefixes
from fieldwork.session import job_folder, materialize
from fieldwork.sources.sinks import write_delimited, write_tuples
from fieldwork.sources.tables import read_table

BY_KEY = ("annual_early", "annual_late", "monthly_average")
TABBED = ("arrests_by_hour", "arrests_by_weekday", "arrests_by_month", "monthly_average")
REPORTS = ("top_blocks", "annual_early", "annual_late", "beat_early", "beat_late", "iucr_early", "iucr_late", *TABBED)


def report_rows(incidents: DataFrame) -> DataFrame:
    """``report``, ``line_no``, ``key`` and ``value`` of every line; yearly and monthly figures by key, others highest first."""
    named = lambda df, report, key, value: df.select(F.lit(report).alias("report") if isinstance(report, str) else report.alias("report"), F.col(key).cast("string").alias("key"), value.cast("long").alias("value"))
    by_era = lambda what: F.concat(F.lit(f"{what}_"), F.col("era"))
    rows = named(top_block_prefixes(incidents), "top_blocks", "block_key", F.col("n"))
    rows = rows.unionByName(named(annual_counts(incidents), by_era("annual"), "year", F.col("n")))
    for what in ("beat", "iucr"):
        rows = rows.unionByName(named(era_average_by(incidents, what), by_era(what), what, F.col("per_year")))
    for unit in ("hour", "weekday", "month"):
        rows = rows.unionByName(named(arrests_by(incidents, unit), f"arrests_by_{unit}", unit, F.col("n")))
    rows = rows.unionByName(named(monthly_average(incidents), "monthly_average", "month", next_integer("avg_events")))
    order = [F.when(~F.col("report").isin(*BY_KEY), F.col("value")).desc(), F.asc("key")]
    return rows.withColumn("line_no", F.row_number().over(Window.partitionBy("report").orderBy(*order)))


def publish_reports(incidents: DataFrame, out_dir: str) -> DataFrame:
    """Write each report to its own folder below ``out_dir``, replacing that of an earlier run; returns the lines."""
    rows = materialize(report_rows(incidents))
    for report in REPORTS:
        write = write_delimited if report in TABBED else write_tuples
        # A report has as many lines as there are beats, codes or hours.
        write(rows.where(F.col("report") == report).coalesce(1).sortWithinPartitions("line_no"), f"{out_dir}/{report}", cols=["key", "value"])
    line = F.when(F.col("report").isin(*TABBED), F.concat_ws("\t", "key", "value")).otherwise(F.format_string("(%s,%d)", "key", "value"))
    return rows.select("report", "line_no", line.alias("line"))


def publish_incident_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The eleven incident reports, written below ``out_dir``."""
    return publish_reports(read_table(spark, root, "incidents"), out_dir or job_folder(spark, "incident_reports"))

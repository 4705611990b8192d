"""Streaming incident jobs: continuous load with quarantine, continuous
upserts of a newer extract, and live arrest and weekly counts.

No stream sets a watermark: rows may arrive months or years late and must
still count, so aggregation state is kept for every key. The keys are
bounded by the city's beats and calendar (24 hours; beats x weeks), not by
the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from fieldwork.functions import hour_of_day
from fieldwork.plans.incidents import (
    TYPED_COLUMNS,
    QUARANTINE_SCHEMA,
    TYPED_SCHEMA,
    merge_into,
    quarantine_rows,
    typed_rows,
    with_event_time,
)
from fieldwork.plans.weekly import LAG_COLUMNS, lag_features, weekly_counts
from fieldwork.session import job_folder
from fieldwork.sources.sinks import read_written, remove_version, version_path, versions
from fieldwork.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA, read_table
from fieldwork.streaming import changelog_writer, latest_rows, newest_version, run_until_caught_up, stream_table, version_writer

HOUR_COUNTS_SCHEMA = T.StructType([T.StructField("hour", T.StringType()), T.StructField("n", T.LongType())])
WEEK_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("beat", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)
LAG_FEATURES_SCHEMA = T.StructType(
    [*WEEK_COUNTS_SCHEMA.fields[:3], T.StructField("label", T.LongType()), *(T.StructField(c, T.LongType()) for c in LAG_COLUMNS)]
)


# --- continuous load --------------------------------------------------------------


def load_writer(typed_dir: str, quarantine_dir: str):
    """Split each de-duplicated batch into typed rows and quarantined rows.

    Each batch writes below ``batch=<id>`` in overwrite mode, so a batch
    replayed after a restart replaces its own files and nothing doubles.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = with_event_time(batch).persist()
        typed_rows(parsed).write.mode("overwrite").partitionBy("year").parquet(f"{typed_dir}/batch={batch_id}")
        quarantine_rows(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        parsed.unpersist()

    return write


def run_load(spark: SparkSession, rows: DataFrame, out_dir: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Process all available rows into ``out_dir``/typed and ``out_dir``/quarantine.

    Repeated ids are exact copies in the extract, so de-duplicating on id
    keeps one copy even when copies arrive in different batches; the state
    holds ids only.
    """
    run_until_caught_up(load_stream_writer(rows, out_dir), checkpoint)
    return read_loaded(spark, f"{out_dir}/typed", f"{out_dir}/quarantine")


def load_stream_writer(rows: DataFrame, out_dir: str) -> DataStreamWriter:
    """The continuous load as a stream writer, to start with any trigger."""
    deduped = rows.dropDuplicates(["id"])
    return deduped.writeStream.foreachBatch(load_writer(f"{out_dir}/typed", f"{out_dir}/quarantine"))


def read_loaded(spark: SparkSession, typed_dir: str, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    typed = read_written(spark, typed_dir, TYPED_SCHEMA).select(*TYPED_COLUMNS)
    quarantine = read_written(spark, quarantine_dir, QUARANTINE_SCHEMA).select("id", "raw_date", "reason")
    return typed, quarantine


def stream_load_incidents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load what has arrived; a run with the same ``folder`` resumes where the last one stopped."""
    folder = folder or job_folder(spark, "stream_load_incidents")
    typed, _ = run_load(spark, stream_table(spark, root, "incidents"), f"{folder}/out", f"{folder}/checkpoint")
    return typed


# --- continuous upserts -------------------------------------------------------------------


def run_upsert(spark: SparkSession, base: DataFrame, updates: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Apply a stream of updated incident rows to a managed incident table.

    The table starts as ``base``. Each micro-batch is merged into the newest
    version below its own number (greatest ``updated_on`` wins, updates win
    ties) and written as the version with that number. A batch replayed after a
    restart therefore starts from the same rows again.
    """
    run_until_caught_up(upsert_stream_writer(spark, base, updates, table_dir), checkpoint)
    done = versions(spark, table_dir)
    if not done:
        return base.select(*INCIDENT_COLUMNS)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(version_path(table_dir, done[-1]))


def upsert_stream_writer(spark: SparkSession, base: DataFrame, updates: DataFrame, table_dir: str) -> DataStreamWriter:
    """The continuous upsert as a stream writer. Of the versions that it writes, the last two stay."""
    written: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into(base, batch, table_dir, batch_id)
        written.append(batch_id)
        while len(written) > 2:
            remove_version(spark, table_dir, written.pop(0))

    return updates.writeStream.foreachBatch(apply)


def stream_incident_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "stream_incident_upsert")
    return run_upsert(
        spark,
        read_table(spark, root, "incidents"),
        stream_table(spark, root, "incident_updates"),
        f"{folder}/table",
        f"{folder}/checkpoint",
    )


# --- live counts -----------------------------------------------------------------------------


def hour_counts(rows: DataFrame) -> DataFrame:
    """Arrests with a usable date per hour; works on a stream or a table."""
    arrests = with_event_time(rows.filter(F.col("arrest") == "true")).filter(F.col("event_time").isNotNull())
    return arrests.groupBy(hour_of_day("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def run_arrests_by_hour(spark: SparkSession, rows: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep per-hour arrest counts current; each batch publishes the hours it changed."""
    run_until_caught_up(arrests_by_hour_writer(rows, out_dir), checkpoint)
    return latest_rows(spark, out_dir, ["hour"], HOUR_COUNTS_SCHEMA).orderBy(F.col("n").desc(), "hour")


def arrests_by_hour_writer(rows: DataFrame, out_dir: str) -> DataStreamWriter:
    """Live per-hour arrest counts as a stream writer publishing changed hours per batch."""
    return hour_counts(rows).writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))


def stream_arrests_by_hour(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "stream_arrests_by_hour")
    return run_arrests_by_hour(spark, stream_table(spark, root, "incidents"), f"{folder}/counts", f"{folder}/checkpoint")


def run_weekly_counts(spark: SparkSession, rows: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep (beat, year, week) counts current; late rows update published weeks."""
    run_until_caught_up(weekly_counts_writer(rows, out_dir), checkpoint)
    return latest_rows(spark, out_dir, ["beat", "year", "week"], WEEK_COUNTS_SCHEMA)


def weekly_counts_writer(rows: DataFrame, out_dir: str) -> DataStreamWriter:
    """Live (beat, year, week) counts as a stream writer publishing changed weeks per batch."""
    return weekly_counts(rows).writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))


def stream_weekly_beat_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "stream_weekly_beat_counts")
    rows = stream_table(spark, root, "incidents").unionByName(stream_table(spark, root, "incident_updates"))
    return run_weekly_counts(spark, rows, f"{folder}/counts", f"{folder}/checkpoint")


# --- live lag features -----------------------------------------------------------------------


def fold_lag_features(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Lag features after ``batch``: late rows raise their own week, and a new week moves the lags of later ones."""
    counts = before.select("beat", "year", "week", F.col("label").alias("n")).unionByName(weekly_counts(batch))
    return lag_features(counts.groupBy("beat", "year", "week").agg(F.sum("n").alias("n")))


def run_lag_features(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Keep the weekly forecast's inputs current; each batch publishes them below ``folder``/features.

    What is kept has one row per beat and week, whatever the number of incidents.
    """
    writer = version_writer(spark, f"{folder}/features", LAG_FEATURES_SCHEMA, fold_lag_features)
    run_until_caught_up(rows.writeStream.foreachBatch(writer), f"{folder}/checkpoint")
    return newest_version(spark, f"{folder}/features", LAG_FEATURES_SCHEMA)


def stream_weekly_lag_features(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lag features over both extracts as they arrive; a run with the same ``folder`` resumes where the last one stopped."""
    rows = stream_table(spark, root, "incidents").unionByName(stream_table(spark, root, "incident_updates"))
    return run_lag_features(spark, rows, folder or job_folder(spark, "stream_weekly_lag_features"))


# --- live row counts -------------------------------------------------------------------------


def row_count_streams(rows: DataFrame) -> dict[str, DataFrame]:
    """The parts of the row counts, each a running total of one row.

    Distinct rows and ids are exact however far apart the copies arrive, so the
    state holds every distinct row and every id.
    """
    one = F.count(F.lit(1))
    totals = with_event_time(rows).groupBy().agg(
        one.alias("n_rows"),
        F.count_if(F.col("arrest") == "true").alias("n_arrests"),
        F.count_if(F.col("event_time").isNull()).alias("n_unusable_date"),
    )
    return {
        "totals": totals,
        "rows": rows.dropDuplicates().groupBy().agg(one.alias("n_distinct_rows")),
        "ids": rows.select("id").dropDuplicates().groupBy().agg(one.alias("n_ids")),
    }


def run_row_counts(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Keep the row counts current; each batch publishes its totals below ``folder``."""
    latest = []
    for name, counts in row_count_streams(rows).items():
        writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{folder}/{name}"))
        run_until_caught_up(writer, f"{folder}/checkpoint_{name}")
        latest.append(latest_rows(spark, f"{folder}/{name}", [], counts.schema))
    stacked = latest[0]
    for part in latest[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = ["n_rows", "n_distinct_rows", "n_ids", "n_arrests", "n_unusable_date"]
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in columns])


def stream_incident_row_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "stream_incident_row_counts")
    return run_row_counts(spark, stream_table(spark, root, "incidents"), folder)

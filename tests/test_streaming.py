"""Streams fed in several batches, stopped and resumed, equal the batch jobs."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldwork.plans import bars, incidents
from fieldwork.sources.tables import INCIDENT_SCHEMA, TRADE_BAR_SCHEMA, read_table
from fieldwork.streaming import bars as bar_streams
from fieldwork.streaming import incidents as incident_streams
from fieldwork.streaming import stream_files
from tests.conftest import data_dir, rows_of


def write_parts(df, folder, first, last, parts=6):
    """Write rows into numbered part folders first..last (of ``parts``) by a hash of all columns."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(first, last + 1):
        tagged.filter(F.col("_part") == p).drop("_part").write.mode("overwrite").parquet(f"{folder}/part{p}")


def test_load_resumes_without_loss_or_doubles(spark):
    raw = read_table(spark, data_dir("sf0.001"), "incidents")
    # Every row twice, so copies land in different batches.
    raw = raw.unionAll(raw)
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_parts(raw.withColumn("_copy", F.monotonically_increasing_id() % 2), src, 0, 2)
    typed, quarantine = incident_streams.run_load(
        spark, stream_files(spark, f"{src}/*", INCIDENT_SCHEMA, max_files=1), f"{out}/t", f"{out}/ckpt"
    )
    write_parts(raw.withColumn("_copy", F.monotonically_increasing_id() % 2), src, 3, 5)
    typed, quarantine = incident_streams.run_load(
        spark, stream_files(spark, f"{src}/*", INCIDENT_SCHEMA, max_files=1), f"{out}/t", f"{out}/ckpt"
    )
    assert rows_of(typed.toPandas()) == rows_of(incidents.typed_incidents(raw).toPandas())
    assert rows_of(quarantine.toPandas()) == rows_of(incidents.quarantined_incidents(raw).toPandas())


def test_arrest_counts_resume_and_count_late_rows(spark):
    raw = read_table(spark, data_dir("sf0.001"), "incidents")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_parts(raw, src, 0, 3)
    incident_streams.run_arrests_by_hour(
        spark, stream_files(spark, f"{src}/*", INCIDENT_SCHEMA, max_files=1), f"{out}/c", f"{out}/ckpt"
    )
    write_parts(raw, src, 4, 5)
    got = incident_streams.run_arrests_by_hour(
        spark, stream_files(spark, f"{src}/*", INCIDENT_SCHEMA, max_files=1), f"{out}/c", f"{out}/ckpt"
    )
    assert rows_of(got.toPandas()) == rows_of(incidents.arrests_by(raw, "hour").toPandas())


def test_row_counts_see_copies_in_different_batches(spark):
    raw = read_table(spark, data_dir("sf0.001"), "incidents")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_parts(raw, f"{src}/a", 0, 3)
    incident_streams.run_row_counts(spark, stream_files(spark, f"{src}/*/*", INCIDENT_SCHEMA, max_files=2), out)
    write_parts(raw, f"{src}/b", 0, 5)
    write_parts(raw, f"{src}/a", 4, 5)
    got = incident_streams.run_row_counts(spark, stream_files(spark, f"{src}/*/*", INCIDENT_SCHEMA, max_files=2), out)
    assert got.collect() == incidents.row_counts(raw.unionAll(raw)).collect()


def test_upsert_stream_equals_merge_and_replay_is_noop(spark):
    root = data_dir("sf0.001")
    base, updates = read_table(spark, root, "incidents"), read_table(spark, root, "incident_updates")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_parts(updates, src, 0, 5)
    stream = stream_files(spark, f"{src}/*", INCIDENT_SCHEMA, max_files=2)
    got = incident_streams.run_upsert(spark, base, stream, f"{out}/table", f"{out}/ckpt")
    expected = incidents.merge_updates(base, updates)
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())
    again = incidents.merge_into(base, updates, f"{out}/table")
    assert rows_of(again.toPandas()) == rows_of(expected.toPandas())


def test_upsert_stopped_while_a_version_is_written(spark, monkeypatch):
    root = data_dir("sf0.001")
    base, updates = read_table(spark, root, "incidents"), read_table(spark, root, "incident_updates")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_parts(updates, src, 0, 5)
    stream = stream_files(spark, f"{src}/*", INCIDENT_SCHEMA, max_files=2)
    merge = incident_streams.merge_into

    def stop_half_way(base, batch, table_dir, number):
        if number == 1:
            merge(base, batch.limit(3), table_dir, number)
            os.remove(f"{table_dir}/version={number}/_SUCCESS")
            raise RuntimeError("stopped")
        return merge(base, batch, table_dir, number)

    monkeypatch.setattr(incident_streams, "merge_into", stop_half_way)
    with pytest.raises(StreamingQueryException):
        incident_streams.run_upsert(spark, base, stream, f"{out}/table", f"{out}/ckpt")
    monkeypatch.undo()
    got = incident_streams.run_upsert(spark, base, stream, f"{out}/table", f"{out}/ckpt")
    assert rows_of(got.toPandas()) == rows_of(incidents.merge_updates(base, updates).toPandas())


def test_bar_stats_stream_equals_batch(spark):
    raw = read_table(spark, data_dir("sf0.001"), "trade_bars")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_parts(raw, src, 0, 5)
    got = bar_streams.run_bar_group_stats(
        spark, stream_files(spark, f"{src}/*", TRADE_BAR_SCHEMA, max_files=1), f"{out}/s", f"{out}/ckpt"
    )
    assert rows_of(got.toPandas()) == rows_of(bars.profit_group_stats(raw).toPandas())

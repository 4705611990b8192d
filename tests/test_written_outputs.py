"""What jobs leave in the folder they are given, and the order of sorted reports."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fieldwork.operators.relational import unordered_pairs
from fieldwork.plans import bars, eras, incidents, ngrams, passengers
from fieldwork.sources.sinks import write_published_csv
from fieldwork.sources.tables import INCIDENT_SCHEMA, PUBLISHED_CSV, read_published_csv, read_table
from tests.conftest import data_dir, rows_of

ROOT = data_dir("sf0.001")


def test_load_replaces_its_output(spark):
    out = tempfile.mkdtemp(prefix="out-")
    first = rows_of(incidents.load_incidents(spark, ROOT, out).toPandas())
    assert rows_of(incidents.load_incidents(spark, ROOT, out).toPandas()) == first
    quarantined = spark.read.parquet(f"{out}/incidents_quarantine")
    assert rows_of(quarantined.toPandas()) == rows_of(incidents.quarantine_incidents(spark, ROOT, out).toPandas())


def test_load_without_a_usable_date(spark):
    root, out = tempfile.mkdtemp(prefix="root-"), tempfile.mkdtemp(prefix="out-")
    read_table(spark, ROOT, "incidents").limit(5).withColumn("date", F.lit("never")).write.parquet(f"{root}/incidents.parquet")
    assert incidents.load_incidents(spark, root, out).count() == 0
    assert incidents.quarantine_incidents(spark, root, out).count() == 5


def test_merge_continues_from_the_merged_table(spark):
    out = tempfile.mkdtemp(prefix="out-")
    merged = rows_of(incidents.merge_incident_updates(spark, ROOT, out).toPandas())
    newest = read_table(spark, ROOT, "incidents").limit(1).withColumn("updated_on", F.lit("2030-01-01").cast("timestamp_ntz"))
    again = incidents.merge_into(read_table(spark, ROOT, "incidents").limit(0), newest, out)
    assert again.count() == len(merged)
    assert again.where("year(updated_on) = 2030").count() == 1


def test_backtest_report_is_appended_to(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="out-")
    monkeypatch.setattr(bars, "backtest", bars.naive_mape)
    n = bars.profit_backtest(spark, ROOT, out).count()
    bars.profit_backtest(spark, ROOT, out)
    assert spark.read.option("header", True).option("sep", " ").csv(f"{out}/report").count() == 2 * n


def test_rejected_ngram_lines_are_kept_with_a_reason(spark):
    out = tempfile.mkdtemp(prefix="out-")
    parsed = ngrams.parse_ngram_lines(spark, ROOT, out).count()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert parsed + rejected.count() == read_table(spark, ROOT, "ngram_lines").count()
    assert {r["reason"] for r in rejected.collect()} <= {"bad_shape", "bad_volumes"}


def test_reports_come_in_their_order(spark):
    pairs = [(-r["corr"], r["beat1"], r["beat2"]) for r in eras.correlated_beats(spark, ROOT).collect()]
    assert pairs and pairs == sorted(pairs)
    for report in (incidents.arrests_by_hour, incidents.arrests_by_weekday, incidents.arrests_by_month):
        counts = [r[1] for r in report(spark, ROOT).collect()]
        assert counts == sorted(counts, reverse=True)


def test_pairs_are_made_in_several_tasks(spark):
    pairs = unordered_pairs(spark.range(60).withColumnRenamed("id", "k"), "k")
    assert pairs.count() == 60 * 59 // 2
    assert pairs.select(F.spark_partition_id()).distinct().count() > 1


def test_published_csv_gives_back_every_value(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    # Values made up to be hard to read back.
    odd = [None, "", " ", "0110", 'a "b", c\\', "x\ny", "x\r\ny\r", "\\N.", "\\", '"', "é,", "  two  "]
    values = spark.createDataFrame([(v,) for v in odd], "block string")
    row = read_table(spark, ROOT, "incidents").limit(1).drop("block")
    df = row.crossJoin(values).withColumn("location_description", F.col("block")).select(*INCIDENT_SCHEMA.names)
    df.write.option("header", True).options(**PUBLISHED_CSV).csv(f"{out}/x")
    assert rows_of(read_published_csv(spark, f"{out}/x", INCIDENT_SCHEMA).toPandas()) == rows_of(df.toPandas())


def test_survival_probabilities_agree_with_the_reported_accuracy(spark):
    rows = passengers.passenger_survival_probabilities(spark, data_dir("sf0.01")).toPandas()
    assert rows["PassengerId"].is_unique
    for name, report in (("logistic", passengers.survival_logistic_classifier), ("forest", passengers.survival_forest_classifier)):
        assert rows[f"{name}_probability"].between(0, 1).all()
        right = (rows[f"{name}_prediction"] == rows["Survived"]).groupby(rows["split"]).mean()
        assert {r["split"]: r["accuracy"] for r in report(spark, data_dir("sf0.01")).collect()} == pytest.approx(right.to_dict())


def test_backtest_predictions_give_the_reported_errors(spark):
    rows = bars.profit_backtest_predictions(spark, data_dir("sf0.01")).toPandas()
    rows = rows[rows["profit"] != 0]
    errors = ((rows["prediction"] - rows["profit"]) / rows["profit"]).abs().groupby(rows["fold"]).mean()
    report = {r["label"]: r["mape"] for r in bars.profit_backtest(spark, data_dir("sf0.01")).collect() if not r["label"].endswith("MAPE:")}
    assert report and report == pytest.approx(errors.to_dict())


def test_published_files_stay_small(spark, tmp_path):
    rows = read_table(spark, ROOT, "incidents").limit(95).coalesce(1)
    write_published_csv(rows, f"{tmp_path}/csv", file_rows=20)
    back = read_published_csv(spark, f"{tmp_path}/csv", INCIDENT_SCHEMA)
    assert sorted(r[0] for r in back.groupBy("_metadata.file_name").count().select("count").collect()) == [15, 20, 20, 20, 20]
    assert rows_of(back.toPandas()) == rows_of(rows.toPandas())


def test_update_changes_shuffle_each_extract_once(spark):
    """Made-up times: the base row is newer, equal, older, missing, or there is none; one id repeats in both extracts."""
    row = read_table(spark, ROOT, "incidents").limit(1).collect()[0].asDict()
    day = lambda d: d and datetime(2020, 1, d)
    frame = lambda rows: spark.createDataFrame([row | {"id": i, "updated_on": day(d), "beat": b} for i, d, b in rows], INCIDENT_SCHEMA)
    base = frame([(1, 5, "a"), (2, 5, "a"), (3, 5, "a"), (4, None, "a"), (6, 5, "a"), (6, 5, "a"), (7, 5, "a"), (8, 5, "a"), (None, 5, "a")])
    updates = frame([(1, 4, "b"), (2, 5, "b"), (3, 6, "a"), (4, 1, "b"), (5, 1, "b"), (6, 6, "b"), (6, 7, "a"), (7, None, "b"), (None, 1, "b")])
    got = incidents.update_changes(base, updates)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 2
    new, same, beat = ("new", []), ("unchanged", []), ("corrected", ["beat"])
    assert {r["id"]: (r["status"], r["changed_columns"]) for r in got.collect()} == {1: same, 2: beat, 3: same, 4: beat, 5: new, 6: same, 7: same, None: new}
    assert got.count() == 8

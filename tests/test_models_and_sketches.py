"""Laws of the model jobs, the random split and the approximate aggregates."""

import math

import numpy as np
from pyspark.sql import functions as F
from fieldwork.plans import bars, incidents, ngrams, passengers
from fieldwork.sources.tables import read_table
from tests.conftest import data_dir

SF = "sf0.01"


def test_split_is_reproducible_and_near_three_quarters(spark):
    root = data_dir(SF)
    a = passengers.passenger_train_test_split(spark, root)
    b = passengers.split_passengers(read_table(spark, root, "passengers").repartition(7))
    n = a.count()
    assert a.select("PassengerId").distinct().count() == n
    share = a.filter(F.col("role") == "train").count() / n
    assert abs(share - 0.75) <= 3 * math.sqrt(0.1875 / n)
    assert a.exceptAll(b).count() == 0


def test_classifiers_beat_majority_class(spark):
    root = data_dir(SF)
    for job in (passengers.survival_logistic_classifier, passengers.survival_forest_classifier):
        got = {r.split: r for r in job(spark, root).collect()}
        assert set(got) == {"train", "test"}
        feats = passengers.model_frame(read_table(spark, root, "passengers"))
        majority = feats.filter(F.col("role") == "train").groupBy("Survived").count().orderBy(F.desc("count")).first()[0]
        test = feats.filter(F.col("role") == "test")
        base = test.filter(F.col("Survived") == majority).count() / test.count()
        assert got["test"].accuracy > base
        assert math.isclose(got["test"].error, 1 - got["test"].accuracy)


def test_importances_are_a_distribution(spark):
    got = passengers.survival_forest_importances(spark, data_dir(SF)).collect()
    assert len({r.feature for r in got}) == len(got)
    assert all(r.importance >= 0 for r in got)
    assert math.isclose(sum(r.importance for r in got), 1.0, abs_tol=1e-9)
    assert "age_filled" in {r.feature for r in got}


def test_backtest_labels_match_naive_and_summaries_agree(spark):
    root = data_dir(SF)
    naive = {r.label: r.mape for r in bars.bar_naive_mape(spark, root).collect()}
    model = {r.label: r.mape for r in bars.profit_backtest(spark, root).collect()}
    assert set(naive) == set(model)
    folds = [v for k, v in model.items() if not k.endswith(":")]
    assert math.isclose(model["Max MAPE:"], max(folds))
    assert math.isclose(model["Min MAPE:"], min(folds))
    assert math.isclose(model["Average MAPE:"], sum(folds) / len(folds))


def _rank_ok(values, q, est):
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values, 1) if v == est]
    return ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_profit_quantiles_within_rank_error(spark):
    root = data_dir(SF)
    exact = bars.clean_bars(read_table(spark, root, "trade_bars")).filter(F.col("profit").isNotNull())
    by_group = {}
    for r in exact.select("bar_group", "profit").collect():
        by_group.setdefault(r.bar_group, []).append(r.profit)
    for r in bars.approx_profit_quantiles(spark, root).collect():
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(by_group[r.bar_group], q, est)


def test_ngram_quantiles_within_rank_error(spark):
    root = data_dir(SF)
    hits = {}
    for r in ngrams.needle_hits(read_table(spark, root, "ngram_lines")).select("needle", "volumes").collect():
        hits.setdefault(r.needle, []).append(r.volumes)
    for r in ngrams.approx_ngram_volume_quantiles(spark, root).collect():
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(hits[r.needle], q, est)


def test_distinct_block_estimates_within_five_percent(spark):
    root = data_dir(SF)
    raw = read_table(spark, root, "incidents")
    exact = {r.beat: r.n for r in raw.groupBy("beat").agg(F.count_distinct("block").alias("n")).collect()}
    for r in incidents.approx_distinct_blocks_by_beat(spark, root).collect():
        assert abs(r.est_blocks - exact[r.beat]) <= 0.05 * exact[r.beat]


def test_arrest_reports_have_equal_totals(spark):
    root = data_dir(SF)
    totals = {sum(r.n for r in job(spark, root).collect())
              for job in (incidents.arrests_by_hour, incidents.arrests_by_weekday, incidents.arrests_by_month)}
    assert len(totals) == 1

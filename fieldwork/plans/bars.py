"""Intraday trade-bar jobs: ten-bar group statistics, previous-group
features, walk-forward folds and profit backtests.

Profit and signals are truncated toward zero to integers; a bar's group is
``ceil(bar_num / 10)``. A bar in group g is described by the profit
statistics of its trade's group g-1 (group 1 by its own).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import abs_pct_error, fixed_bucket, parse_date_prefix, truncate_int
from fieldwork.operators.ml import fit_pipeline, forest_regressor
from fieldwork.operators.relational import append_summary, join_features
from fieldwork.operators.stats import group_stats
from fieldwork.operators.timeseries import previous_bucket_stats, walk_forward_folds
from fieldwork.session import job_folder
from fieldwork.sources.sinks import append_report
from fieldwork.sources.tables import BAR_SIGNALS, read_table

GROUP_WIDTH = 10
MAX_GROUP = 12
LAG_STATS = ["lag_profit_min", "lag_profit_max", "lag_profit_avg", "lag_profit_sum"]
# Years whose halves start the walk-forward folds.
FOLD_START_YEAR, FOLD_END_YEAR = 2008, 2015


def clean_bars(bars: DataFrame) -> DataFrame:
    """Bars with truncated integer profit and signals, year, month and group."""
    date = parse_date_prefix("time_stamp")
    return bars.select(
        "trade_id",
        "bar_num",
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        fixed_bucket("bar_num", GROUP_WIDTH).alias("bar_group"),
        truncate_int("profit").alias("profit"),
        *[truncate_int(v).alias(v) for v in BAR_SIGNALS],
    )


def profit_group_stats(bars: DataFrame) -> DataFrame:
    """Min, max, mean and sum of truncated profit per (trade, group)."""
    stats = group_stats(clean_bars(bars), ["trade_id", "bar_group"], "profit", prefix="profit_")
    return stats.select(
        "trade_id",
        "bar_group",
        F.col("profit_min").cast("int").alias("profit_min"),
        F.col("profit_max").cast("int").alias("profit_max"),
        F.col("profit_avg").cast("double").alias("profit_avg"),
        F.col("profit_sum").cast("long").alias("profit_sum"),
    )


def bar_group_stats(spark: SparkSession, root: str) -> DataFrame:
    return profit_group_stats(read_table(spark, root, "trade_bars"))


BAR_GROUP_STATS_SQL = """
SELECT trade_id, ceil(bar_num / 10)::INT AS bar_group, min(p)::INT AS profit_min, max(p)::INT AS profit_max,
  avg(p)::DOUBLE AS profit_avg, sum(p)::BIGINT AS profit_sum
FROM (SELECT *, trunc(profit)::INT AS p FROM trade_bars) GROUP BY ALL
"""


def own_group_stats(bars: DataFrame) -> DataFrame:
    """Each bar beside the profit statistics of its own (trade, group), itself included.

    A trade has a bounded number of bars, so its window stays small.
    """
    own = Window.partitionBy("trade_id", "bar_group")
    return clean_bars(bars).select(
        "trade_id",
        "bar_num",
        "bar_group",
        "profit",
        F.min("profit").over(own).cast("int").alias("profit_min"),
        F.max("profit").over(own).cast("int").alias("profit_max"),
        F.avg("profit").over(own).cast("double").alias("profit_avg"),
        F.sum("profit").over(own).cast("long").alias("profit_sum"),
    )


def bar_own_group_stats(spark: SparkSession, root: str) -> DataFrame:
    return own_group_stats(read_table(spark, root, "trade_bars"))


BAR_OWN_GROUP_STATS_SQL = """
SELECT trade_id, bar_num, ceil(bar_num / 10)::INT AS bar_group, p AS profit, min(p) OVER w AS profit_min,
  max(p) OVER w AS profit_max, (avg(p) OVER w)::DOUBLE AS profit_avg, (sum(p) OVER w)::BIGINT AS profit_sum
FROM (SELECT *, trunc(profit)::INT AS p FROM trade_bars)
WINDOW w AS (PARTITION BY trade_id, ceil(bar_num / 10)::INT)
"""


def features(bars: DataFrame) -> DataFrame:
    """Each bar with its signals and the previous group's profit statistics.

    Statistics rows are re-keyed to the group they describe, then joined to
    the bars on (trade, group); bars in groups outside 1..12 or without a
    previous group drop out.
    """
    clean = clean_bars(bars)
    stats = profit_group_stats(bars).select(
        "trade_id",
        "bar_group",
        F.col("profit_min").alias("lag_profit_min"),
        F.col("profit_max").alias("lag_profit_max"),
        F.col("profit_avg").alias("lag_profit_avg"),
        F.col("profit_sum").alias("lag_profit_sum"),
    )
    prev = previous_bucket_stats(stats, "trade_id", "bar_group", MAX_GROUP)
    joined = join_features(clean.filter(F.col("bar_group").between(1, MAX_GROUP)), prev, ["trade_id", "bar_group"])
    return joined.select(
        "trade_id", "bar_num", "year", "month", "bar_group", "profit", *BAR_SIGNALS, *LAG_STATS
    )


def bar_features(spark: SparkSession, root: str) -> DataFrame:
    return features(read_table(spark, root, "trade_bars"))


_SIGNALS_SQL = ", ".join(f"trunc({v})::INT AS {v}" for v in BAR_SIGNALS)

BAR_FEATURES_SQL = f"""
WITH b AS (
  SELECT trade_id, bar_num, year(d) AS year, month(d) AS month, ceil(bar_num / 10)::INT AS bar_group,
         trunc(profit)::INT AS profit, {_SIGNALS_SQL}
  FROM (SELECT *, TRY_CAST(substr(time_stamp, 1, 10) AS DATE) AS d FROM trade_bars)),
s AS (SELECT trade_id, bar_group, min(profit)::INT AS mn, max(profit)::INT AS mx, avg(profit)::DOUBLE AS av,
        sum(profit)::BIGINT AS sm FROM b GROUP BY ALL),
t AS (SELECT trade_id, bar_group + 1 AS target, mn, mx, av, sm FROM s WHERE bar_group >= 1
      UNION ALL SELECT trade_id, 1 AS target, mn, mx, av, sm FROM s WHERE bar_group = 1)
SELECT b.trade_id, bar_num, year, month, b.bar_group, profit, {", ".join(BAR_SIGNALS)},
  mn AS lag_profit_min, mx AS lag_profit_max, av AS lag_profit_avg, sm AS lag_profit_sum
FROM b JOIN t ON b.trade_id = t.trade_id AND b.bar_group = t.target
WHERE b.bar_group BETWEEN 1 AND 12
"""


def fold_rows(bars: DataFrame) -> DataFrame:
    """Bar features tagged with (fold, role) of the walk-forward backtest."""
    return walk_forward_folds(features(bars), "year", "month", FOLD_START_YEAR, FOLD_END_YEAR)


def fold_sizes(bars: DataFrame) -> DataFrame:
    """Rows per (fold, role), keeping only folds that have both roles.

    The tagged rows are aggregated once; the both-roles check runs over the
    handful of aggregated (fold, role) rows.
    """
    counts = fold_rows(bars).groupBy("fold", "role").agg(F.count(F.lit(1)).alias("n_rows"))
    roles = F.count(F.lit(1)).over(Window.partitionBy("fold"))
    return counts.withColumn("_roles", roles).filter(F.col("_roles") == 2).drop("_roles")


def bar_walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    return fold_sizes(read_table(spark, root, "trade_bars"))


_FOLDS_SQL = f"""
f AS ({BAR_FEATURES_SQL}),
tagged AS (
  SELECT *, (year || '-7') AS fold, 'train' AS role FROM f WHERE month BETWEEN 1 AND 6 AND year BETWEEN 2008 AND 2015
  UNION ALL SELECT *, ((year + 1) || '-1'), 'train' FROM f WHERE month BETWEEN 7 AND 12 AND year BETWEEN 2008 AND 2014
  UNION ALL SELECT *, (year || '-7'), 'test' FROM f WHERE month = 7 AND year BETWEEN 2008 AND 2015
  UNION ALL SELECT *, (year || '-1'), 'test' FROM f WHERE month = 1 AND year - 1 BETWEEN 2008 AND 2014),
ok AS (SELECT fold FROM tagged GROUP BY fold HAVING count(DISTINCT role) = 2)
"""

BAR_WALK_FORWARD_FOLDS_SQL = f"""
WITH {_FOLDS_SQL}
SELECT fold, role, count(*) AS n_rows FROM tagged WHERE fold IN (SELECT fold FROM ok) GROUP BY ALL
"""


def with_summary(per_fold: DataFrame) -> DataFrame:
    return append_summary(per_fold, "label", "mape")


def naive_mape(bars: DataFrame) -> DataFrame:
    """Per fold, MAPE of forecasting profit by the previous group's mean, plus summary rows.

    One aggregation over the tagged rows yields both the fold's test error
    and whether the fold has training rows at all.
    """
    rows = fold_rows(bars)
    ape = abs_pct_error("lag_profit_avg", F.col("profit").cast("double"))
    per_fold = rows.groupBy(F.col("fold").alias("label")).agg(
        F.avg(F.when(F.col("role") == "test", ape)).alias("mape"),
        F.count_if(F.col("role") == "train").alias("_train"),
        F.count_if(F.col("role") == "test").alias("_test"),
    )
    per_fold = per_fold.filter((F.col("_train") > 0) & (F.col("_test") > 0)).select("label", "mape")
    return with_summary(per_fold)


def bar_naive_mape(spark: SparkSession, root: str) -> DataFrame:
    return naive_mape(read_table(spark, root, "trade_bars"))


BAR_NAIVE_MAPE_SQL = f"""
WITH {_FOLDS_SQL},
m AS (SELECT fold AS label, avg(CASE WHEN profit <> 0 THEN abs((lag_profit_avg - profit) / profit) END) AS mape
      FROM tagged WHERE role = 'test' AND fold IN (SELECT fold FROM ok) GROUP BY fold)
SELECT label, mape FROM m
UNION ALL SELECT 'Max MAPE:', max(mape) FROM m
UNION ALL SELECT 'Min MAPE:', min(mape) FROM m
UNION ALL SELECT 'Average MAPE:', avg(mape) FROM m
"""

MODEL_FEATURES = ["bar_num", *BAR_SIGNALS, *LAG_STATS]


def fold_table(bars: DataFrame) -> tuple[DataFrame, list[str]]:
    """Model rows written by fold and role, so that a fit reads only its own; and the folds with both roles."""
    spark, cond = bars.sparkSession, F.col("profit").isNotNull()
    for c in MODEL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    rows = fold_rows(bars).filter(cond).withColumn("label", F.col("profit").cast("double"))
    path = f"{job_folder(spark, 'backtest_folds')}/rows"
    rows.write.partitionBy("fold", "role").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    roles = rows.select("fold", "role").distinct().groupBy("fold").count().filter("count = 2")
    return rows, sorted(r.fold for r in roles.collect())


def predict_fold(rows: DataFrame, fold: str, seed: int) -> DataFrame:
    """Test rows of ``fold`` with the profit predicted by a forest fitted on its training rows."""
    own = rows.filter(F.col("fold") == fold)
    model = fit_pipeline(own.filter(F.col("role") == "train"), [], MODEL_FEATURES, forest_regressor(seed=seed))
    return model.transform(own.filter(F.col("role") == "test"))


def backtest(bars: DataFrame, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Walk-forward random-forest backtest: MAPE per fold plus summary rows.

    Each fold's fit is a distributed MLlib job; folds are independent, so a few
    threads submit them at once. Only the fold calendar (at most 15 labels) and
    one number per fold come back to the driver.
    """
    rows, folds = fold_table(bars)

    def error(fold: str) -> tuple[str, float | None]:
        return fold, predict_fold(rows, fold, seed).agg(F.avg(abs_pct_error("prediction", "label"))).first()[0]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(error, folds))
    return with_summary(bars.sparkSession.createDataFrame(results, "label string, mape double"))


def backtest_predictions(bars: DataFrame, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Actual and predicted profit of every test bar of the backtest."""
    rows, folds = fold_table(bars)
    columns = ["fold", "trade_id", "bar_num", "profit", "prediction"]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scored = list(pool.map(lambda fold: predict_fold(rows, fold, seed).select(*columns), folds))
    none = rows.withColumn("prediction", F.lit(None).cast("double")).select(*columns).limit(0)
    return reduce(DataFrame.union, scored) if scored else none


def profit_backtest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return backtest_predictions(read_table(spark, root, "trade_bars"))


def profit_backtest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Backtest report, also appended space-separated with a header."""
    report = backtest(read_table(spark, root, "trade_bars"))
    append_report(report, f"{out_dir or job_folder(spark, 'profit_backtest')}/report", sep=" ")
    return report


def quantiles_by_group(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of truncated profit per group."""
    q = F.percentile_approx("profit", [0.1, 0.5, 0.9], accuracy)
    return clean_bars(bars).groupBy("bar_group").agg(q.alias("_q")).select(
        "bar_group",
        F.col("_q")[0].cast("int").alias("p10"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p90"),
    )


def approx_profit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quantiles_by_group(read_table(spark, root, "trade_bars"))

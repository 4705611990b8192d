"""Era comparisons and correlated patrol areas.

Two administrations' eras are compared by yearly incident counts; beats and
offence codes are ranked by their average incidents per year in each era;
beats are paired by the Pearson correlation of their yearly counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.operators.stats import annualised_count, pairwise_correlation, period_series, series_pair_corr, strongest_pairs
from fieldwork.session import checkpoint_root, job_folder, materialize
from fieldwork.sources.sinks import write_csv
from fieldwork.sources.tables import read_table

# The two eras compared: name -> (first year, last year). 2011 is left out on purpose.
ERAS: Mapping[str, tuple[int, int]] = {"early": (2001, 2010), "late": (2012, 2018)}
# Years whose counts give each era's percentage fall.
ERA_DROP_YEARS: Mapping[str, tuple[int, int]] = {"early": (2001, 2007), "late": (2012, 2018)}
CORRELATION_YEARS = (2015, 2016, 2017, 2018, 2019)


def era_label(year: Column, eras: Mapping[str, tuple[int, int]] = ERAS) -> Column:
    """Era name of a year, NULL outside every era."""
    out = F.lit(None).cast("string")
    for name, (lo, hi) in reversed(list(eras.items())):
        out = F.when(year.between(lo, hi), F.lit(name)).otherwise(out)
    return out


def era_length(era: Column, eras: Mapping[str, tuple[int, int]] = ERAS) -> Column:
    out = F.lit(None).cast("int")
    for name, (lo, hi) in eras.items():
        out = F.when(era == name, F.lit(hi - lo + 1)).otherwise(out)
    return out


def in_eras(incidents: DataFrame, eras: Mapping[str, tuple[int, int]] = ERAS) -> DataFrame:
    """Rows of any era, labelled in one pass; the year filter reaches the scan."""
    cond = F.lit(False)
    for lo, hi in eras.values():
        cond = cond | F.col("year").between(lo, hi)
    return incidents.filter(cond).withColumn("era", era_label(F.col("year"), eras))


# --- yearly counts -------------------------------------------------------------------


def annual_counts(incidents: DataFrame, eras=ERAS) -> DataFrame:
    return (
        in_eras(incidents, eras)
        .groupBy("era", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("era", "year")
    )


def era_annual_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly counts per era, also written as one output per era sorted by year."""
    result = materialize(annual_counts(read_table(spark, root, "incidents")))
    write_per_era(result, f"{job_folder(spark, 'era_annual_counts')}/by_era", [F.col("year")])
    return result


ERA_ANNUAL_COUNTS_SQL = """
SELECT CASE WHEN year BETWEEN 2001 AND 2010 THEN 'early' ELSE 'late' END AS era, year, count(*) AS n
FROM incidents WHERE year BETWEEN 2001 AND 2010 OR year BETWEEN 2012 AND 2018
GROUP BY ALL ORDER BY era, year
"""


def write_per_era(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """One CSV output per era (``era=<name>`` folders), each sorted by ``order``."""
    df.orderBy("era", *order).write.mode("overwrite").partitionBy("era").option("header", True).csv(path)


def percent_drops(incidents: DataFrame, spans=ERA_DROP_YEARS) -> DataFrame:
    """Per era, counts of its first and last year and the percentage fall."""
    years = sorted({y for span in spans.values() for y in span})
    counts = incidents.filter(F.col("year").isin(years)).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("era"), F.lit(lo).alias("start_year"), F.lit(hi).alias("end_year"))
            for name, (lo, hi) in spans.items()
        ]
    )
    eras = counts.sparkSession.range(1).select(F.inline(rows))
    # Both sides are tiny (one row per era, one per year): a broadcast join.
    start = counts.select(F.col("year").alias("start_year"), F.col("n").alias("n_start"))
    end = counts.select(F.col("year").alias("end_year"), F.col("n").alias("n_end"))
    out = eras.join(F.broadcast(start), "start_year", "left").join(F.broadcast(end), "end_year", "left")
    out = out.select(
        "era",
        "start_year",
        "end_year",
        F.coalesce("n_start", F.lit(0)).alias("n_start"),
        F.coalesce("n_end", F.lit(0)).alias("n_end"),
    )
    return out.withColumn(
        "pct_drop",
        F.try_divide(100.0 * (F.col("n_start") - F.col("n_end")), F.col("n_start").cast("double")),
    ).orderBy("era")


def era_percent_drop(spark: SparkSession, root: str) -> DataFrame:
    return percent_drops(read_table(spark, root, "incidents"))


ERA_PERCENT_DROP_SQL = """
WITH c AS (SELECT year, count(*) AS n FROM incidents GROUP BY year),
e AS (SELECT * FROM (VALUES ('early', 2001, 2007), ('late', 2012, 2018)) t(era, start_year, end_year))
SELECT era, start_year, end_year, coalesce(s.n, 0) AS n_start, coalesce(x.n, 0) AS n_end,
  CASE WHEN coalesce(s.n, 0) = 0 THEN NULL
       ELSE 100.0 * (coalesce(s.n, 0) - coalesce(x.n, 0)) / coalesce(s.n, 0) END AS pct_drop
FROM e LEFT JOIN c s ON s.year = e.start_year LEFT JOIN c x ON x.year = e.end_year
"""


# --- per-year averages by beat or code ------------------------------------------------------


def era_average_by(incidents: DataFrame, key: str, eras=ERAS) -> DataFrame:
    """Rows per (era, key) divided by the era's length in years, rounded down."""
    rows = in_eras(incidents, eras).withColumn("_years", era_length(F.col("era"), eras))
    return annualised_count(rows, ["era", key], F.col("_years")).orderBy(F.col("per_year").desc(), "era", key)


def era_average_by_beat(spark: SparkSession, root: str) -> DataFrame:
    """Per-year averages by beat, also written as one output per era, busiest first."""
    result = materialize(era_average_by(read_table(spark, root, "incidents"), "beat"))
    write_per_era(result, f"{job_folder(spark, 'era_average_by_beat')}/by_era", [F.col("per_year").desc(), F.col("beat")])
    return result


def era_average_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Per-year averages by offence code, also written as one output per era."""
    result = materialize(era_average_by(read_table(spark, root, "incidents"), "iucr"))
    write_per_era(result, f"{job_folder(spark, 'era_average_by_code')}/by_era", [F.col("per_year").desc(), F.col("iucr")])
    return result


def _era_average_sql(key: str) -> str:
    return f"""
SELECT era, {key}, (count(*) // max(years))::BIGINT AS per_year FROM (
  SELECT CASE WHEN year BETWEEN 2001 AND 2010 THEN 'early' ELSE 'late' END AS era,
         CASE WHEN year BETWEEN 2001 AND 2010 THEN 10 ELSE 7 END AS years, {key}
  FROM incidents WHERE year BETWEEN 2001 AND 2010 OR year BETWEEN 2012 AND 2018
) GROUP BY era, {key} ORDER BY per_year DESC
"""


ERA_AVERAGE_BY_BEAT_SQL = _era_average_sql("beat")
ERA_AVERAGE_BY_CODE_SQL = _era_average_sql("iucr")


def top_changes(per_year: DataFrame, key: str, k: int = 10, before: str = "early", after: str = "late") -> DataFrame:
    """Which keys entered, left or stayed in the top ``k`` between two eras.

    Both eras are ranked in one pass by a per-era ``row_number`` limited to
    ``k``; Spark keeps only each task's local top ``k`` per era before the
    shuffle (a window group limit), so no era's keys are gathered into one
    partition. The ranks are then folded into one row per key.
    """
    w = Window.partitionBy("era").orderBy(F.col("per_year").desc(), F.col(key))
    top = per_year.filter(F.col("era").isin(before, after)).withColumn("_rank", F.row_number().over(w))
    top = top.filter(F.col("_rank") <= k)
    ranks = top.groupBy(key).agg(
        F.max(F.when(F.col("era") == before, F.col("_rank"))).cast("int").alias(f"rank_{before}"),
        F.max(F.when(F.col("era") == after, F.col("_rank"))).cast("int").alias(f"rank_{after}"),
    )
    status = (
        F.when(F.col(f"rank_{before}").isNotNull() & F.col(f"rank_{after}").isNotNull(), F.lit("stayed"))
        .when(F.col(f"rank_{before}").isNotNull(), F.lit("left"))
        .otherwise(F.lit("entered"))
    )
    return ranks.select(key, f"rank_{before}", f"rank_{after}", status.alias("status")).orderBy(key)


def era_top_beat_changes(spark: SparkSession, root: str) -> DataFrame:
    per_year = era_average_by(read_table(spark, root, "incidents"), "beat")
    return top_changes(per_year, "beat")


def era_top_code_changes(spark: SparkSession, root: str) -> DataFrame:
    per_year = era_average_by(read_table(spark, root, "incidents"), "iucr")
    return top_changes(per_year, "iucr")


def _top_changes_sql(key: str) -> str:
    return f"""
WITH p AS ({_era_average_sql(key).replace("ORDER BY per_year DESC", "")}),
r AS (SELECT era, {key}, row_number() OVER (PARTITION BY era ORDER BY per_year DESC, {key}) AS rk FROM p),
e AS (SELECT {key}, rk FROM r WHERE era = 'early' AND rk <= 10),
l AS (SELECT {key}, rk FROM r WHERE era = 'late' AND rk <= 10)
SELECT coalesce(e.{key}, l.{key}) AS {key}, e.rk::INT AS rank_early, l.rk::INT AS rank_late,
  CASE WHEN e.rk IS NOT NULL AND l.rk IS NOT NULL THEN 'stayed' WHEN e.rk IS NOT NULL THEN 'left' ELSE 'entered' END
    AS status
FROM e FULL OUTER JOIN l ON e.{key} = l.{key}
"""


ERA_TOP_BEAT_CHANGES_SQL = _top_changes_sql("beat")
ERA_TOP_CODE_CHANGES_SQL = _top_changes_sql("iucr")


def describe_codes(changes: DataFrame, codes: DataFrame) -> DataFrame:
    """Top-code changes with the lookup's category and description.

    Codes missing from the lookup keep NULL descriptions.
    """
    lookup = codes.dropDuplicates(["iucr"]).select("iucr", "primary_type", "description")
    return changes.join(lookup, "iucr", "left").select(
        "iucr", "primary_type", "description", "rank_early", "rank_late", "status"
    ).orderBy(F.coalesce("rank_late", "rank_early"), "iucr")


def era_top_codes_described(spark: SparkSession, root: str) -> DataFrame:
    per_year = era_average_by(read_table(spark, root, "incidents"), "iucr")
    return describe_codes(top_changes(per_year, "iucr"), read_table(spark, root, "offense_codes"))


ERA_TOP_CODES_DESCRIBED_SQL = f"""
WITH t AS ({_top_changes_sql("iucr")})
SELECT t.iucr, o.primary_type, o.description, rank_early, rank_late, status
FROM t LEFT JOIN (SELECT DISTINCT ON (iucr) * FROM offense_codes) o ON o.iucr = t.iucr
"""


# --- correlated beats ----------------------------------------------------------------------------


def yearly_series(incidents: DataFrame, years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """One row per beat with its count in each year (0 when absent) and exact moments."""
    return period_series(incidents, "beat", "year", years)


def beat_correlations(incidents: DataFrame, years: Sequence[int] = CORRELATION_YEARS,
                      blocks: int | None = None) -> DataFrame:
    """Pearson r of yearly counts for every unordered pair of beats, by r descending.

    Pairs with a constant series or with r exactly 1 are left out, decided on
    exact integer moments.
    """
    return pairwise_correlation(incidents, "beat", "year", years, blocks)


def correlated_beats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All beat pairs by correlation, also written as CSV with a header."""
    result = beat_correlations(read_table(spark, root, "incidents"))
    path = f"{out_dir or job_folder(spark, 'correlated_beats')}/pairs"
    write_csv(result, path)
    written = spark.read.option("header", True).schema("beat1 string, beat2 string, corr double").csv(path)
    return written.orderBy(F.col("corr").desc(), "beat1", "beat2")


def adjacent_correlations(incidents: DataFrame, adjacency: DataFrame,
                          years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """Correlation of yearly counts for beats that share a boundary.

    Only listed pairs are scored: two equi-joins against the per-beat
    series, never an all-pairs product.
    """
    series = yearly_series(incidents, years)
    cols = series.columns
    s1 = series.select(*[F.col(c).alias(f"{c}1") for c in cols])
    s2 = series.select(*[F.col(c).alias(f"{c}2") for c in cols])
    pairs = adjacency.dropDuplicates(["beat", "neighbor_beat"])
    joined = pairs.join(s1, pairs["beat"] == s1["beat1"]).join(s2, pairs["neighbor_beat"] == s2["beat2"])
    r, drop = series_pair_corr(len(years))
    return (
        joined.select("beat", "neighbor_beat", r.alias("corr"), "shared_edge_m", drop.alias("_drop"))
        .filter(~F.col("_drop"))
        .drop("_drop")
        .orderBy(F.col("corr").desc(), "beat", "neighbor_beat")
    )


def adjacent_correlated_beats(spark: SparkSession, root: str) -> DataFrame:
    return adjacent_correlations(read_table(spark, root, "incidents"), read_table(spark, root, "beat_adjacency"))


def top_correlated_beats(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` pairs of beats whose yearly counts move most alike, and whether they share a boundary."""
    checkpoint_root(spark)
    pairs = strongest_pairs(read_table(spark, root, "incidents"), "beat", "year", CORRELATION_YEARS, k)
    listed = read_table(spark, root, "beat_adjacency").select(
        F.greatest("beat", "neighbor_beat").alias("beat1"), F.least("beat", "neighbor_beat").alias("beat2"), F.lit(True).alias("adjacent")
    )
    return pairs.join(listed.distinct(), ["beat1", "beat2"], "left").select("rank", "beat1", "beat2", "corr", F.coalesce("adjacent", F.lit(False)).alias("adjacent"))


_SERIES_SQL = """
s AS (
  SELECT beat,
    count(*) FILTER (WHERE year = 2015)::HUGEINT AS y0, count(*) FILTER (WHERE year = 2016)::HUGEINT AS y1,
    count(*) FILTER (WHERE year = 2017)::HUGEINT AS y2, count(*) FILTER (WHERE year = 2018)::HUGEINT AS y3,
    count(*) FILTER (WHERE year = 2019)::HUGEINT AS y4
  FROM incidents WHERE year BETWEEN 2015 AND 2019 GROUP BY beat),
m AS (SELECT *, y0 + y1 + y2 + y3 + y4 AS sx, y0*y0 + y1*y1 + y2*y2 + y3*y3 + y4*y4 AS sxx FROM s)
"""

_PAIR_SQL = """
  (5 * (a.y0*b.y0 + a.y1*b.y1 + a.y2*b.y2 + a.y3*b.y3 + a.y4*b.y4) - a.sx*b.sx) AS c,
  (5 * a.sxx - a.sx*a.sx) AS v1, (5 * b.sxx - b.sx*b.sx) AS v2
"""

CORRELATED_BEATS_SQL = f"""
WITH {_SERIES_SQL},
p AS (SELECT a.beat AS beat1, b.beat AS beat2, {_PAIR_SQL} FROM m a JOIN m b ON a.beat > b.beat)
SELECT beat1, beat2, c::DOUBLE / sqrt(v1::DOUBLE * v2::DOUBLE) AS corr FROM p
WHERE v1 <> 0 AND v2 <> 0 AND NOT (c > 0 AND c*c = v1*v2)
ORDER BY corr DESC, beat1, beat2
"""

ADJACENT_CORRELATED_BEATS_SQL = f"""
WITH {_SERIES_SQL},
adj AS (SELECT DISTINCT ON (beat, neighbor_beat) * FROM beat_adjacency),
p AS (SELECT j.beat, j.neighbor_beat, j.shared_edge_m, {_PAIR_SQL}
      FROM adj j JOIN m a ON a.beat = j.beat JOIN m b ON b.beat = j.neighbor_beat)
SELECT beat, neighbor_beat, c::DOUBLE / sqrt(v1::DOUBLE * v2::DOUBLE) AS corr, shared_edge_m FROM p
WHERE v1 <> 0 AND v2 <> 0 AND NOT (c > 0 AND c*c = v1*v2)
ORDER BY corr DESC, beat, neighbor_beat
"""

# Two different correlations of such counts are further apart than the 36 digits kept here.
TOP_CORRELATED_BEATS_SQL = f"""
WITH {_SERIES_SQL},
p AS (SELECT a.beat AS beat1, b.beat AS beat2, {_PAIR_SQL} FROM m a JOIN m b ON a.beat > b.beat),
q AS (SELECT *, c::DOUBLE / sqrt(v1::DOUBLE * v2::DOUBLE) AS corr, sign(c) * (c*c*1000000000000000000 // (v1*v2)) AS high,
        sign(c) * ((c*c*1000000000000000000 % (v1*v2)) * 1000000000000000000 // (v1*v2)) AS low
      FROM p WHERE v1 <> 0 AND v2 <> 0 AND NOT (c > 0 AND c*c = v1*v2)),
r AS (SELECT row_number() OVER (ORDER BY high DESC, low DESC, beat1, beat2)::INT AS rank, beat1, beat2, corr FROM q)
SELECT r.*, EXISTS (SELECT 1 FROM beat_adjacency x WHERE (x.beat, x.neighbor_beat) IN ((beat1, beat2), (beat2, beat1))) AS adjacent
FROM r WHERE rank <= 50
"""

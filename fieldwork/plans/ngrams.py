"""Book n-gram jobs over raw count lines: parsing, validation, substring
means, volume spread and quantiles.

A line is ``ngram year match_count volume_count`` with whitespace between
fields; a bigram's two words make five tokens in all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.relational import match_substrings
from fieldwork.operators.stats import population_stddev
from fieldwork.session import job_folder, materialize
from fieldwork.sources.sinks import write_delimited
from fieldwork.sources.tables import read_table
from fieldwork.sources.text import parse_ngrams

# Substrings searched for in n-gram words.
NEEDLES = ("nu", "chi", "haw")


def parse_ngram_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of well-shaped lines with a numeric volume count; rejected lines are written with the reason."""
    lines = read_table(spark, root, "ngram_lines")
    rejected = parse_ngrams(lines, keep_rejected=True).filter(F.col("reason").isin("bad_shape", "bad_volumes"))
    rejected.select("line", "reason").write.mode("overwrite").parquet(f"{out_dir or job_folder(spark, 'parse_ngram_lines')}/rejected")
    return parse_ngrams(lines)


def line_reasons(lines: DataFrame) -> DataFrame:
    """Lines per validation outcome: unigram, bigram or a rejection reason."""
    return parse_ngrams(lines, keep_rejected=True).groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def ngram_line_validation(spark: SparkSession, root: str) -> DataFrame:
    return line_reasons(read_table(spark, root, "ngram_lines"))


def needle_hits(lines: DataFrame, needles: Sequence[str] = NEEDLES, lo: int = 1, hi: int = 2020) -> DataFrame:
    """(year, needle, volumes) for each word of a valid line containing a needle."""
    rows = parse_ngrams(lines).filter(F.col("year").between(lo, hi))
    return match_substrings(rows, "words", needles)


def substring_means(lines: DataFrame, needles: Sequence[str] = NEEDLES) -> DataFrame:
    return needle_hits(lines, needles).groupBy("year", "needle").agg(F.avg("volumes").alias("avg_volumes"))


def ngram_substring_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean volume per (year, needle), also written as ``year,needle,avg_volumes`` lines."""
    result = materialize(substring_means(read_table(spark, root, "ngram_lines")))
    write_delimited(result, f"{job_folder(spark, 'ngram_substring_mean')}/means", sep=",")
    return result


def volume_stddev(lines: DataFrame) -> DataFrame:
    return population_stddev(parse_ngrams(lines), "volumes")


def ngram_volume_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Population standard deviation of volumes, also written as one text line."""
    result = materialize(volume_stddev(read_table(spark, root, "ngram_lines")))
    write_delimited(result.select("stddev"), f"{job_folder(spark, 'ngram_volume_stddev')}/stddev")
    return result


def volume_quantiles(lines: DataFrame, needles: Sequence[str] = NEEDLES, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of matched volumes per needle.

    Greenwald-Khanna sketches with rank error at most ``1 / accuracy``,
    merged across tasks; each returned value is one of the inputs.
    """
    q = F.percentile_approx("volumes", [0.5, 0.9, 0.99], accuracy)
    return needle_hits(lines, needles).groupBy("needle").agg(q.alias("_q")).select(
        "needle", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_ngram_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return volume_quantiles(read_table(spark, root, "ngram_lines"))


# Reference SQL: DuckDB's regexp_split_to_array and list functions mirror the parser.
_TOKENS_SQL = r"""
t AS (SELECT regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') AS tok FROM ngram_lines),
p AS (
  SELECT tok, len(tok) AS n,
    CASE WHEN regexp_full_match(tok[len(tok)], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(tok[len(tok)] AS DOUBLE) END AS volumes,
    CASE WHEN regexp_full_match(tok[len(tok) - 2], '[+-]?[0-9]+')
         THEN TRY_CAST(tok[len(tok) - 2] AS INTEGER) END AS year
  FROM t)
"""

NGRAM_LINE_VALIDATION_SQL = f"""
WITH {_TOKENS_SQL}
SELECT CASE WHEN n NOT IN (4, 5) THEN 'bad_shape' WHEN volumes IS NULL THEN 'bad_volumes'
            WHEN year IS NULL OR year NOT BETWEEN 1 AND 2020 THEN 'bad_year'
            WHEN n = 4 THEN 'unigram' ELSE 'bigram' END AS reason,
  count(*) AS n_lines
FROM p GROUP BY 1
"""

NGRAM_VOLUME_STDDEV_SQL = f"""
WITH {_TOKENS_SQL}
SELECT count(*) AS n_lines, stddev_pop(volumes) AS stddev FROM p WHERE n IN (4, 5) AND volumes IS NOT NULL
"""

NGRAM_SUBSTRING_MEAN_SQL = f"""
WITH {_TOKENS_SQL},
w AS (SELECT year, volumes, unnest(tok[1:n - 3]) AS word FROM p
      WHERE n IN (4, 5) AND volumes IS NOT NULL AND year BETWEEN 1 AND 2020),
h AS (SELECT year, volumes, unnest(['nu', 'chi', 'haw']) AS needle, word FROM w)
SELECT year, needle, avg(volumes) AS avg_volumes FROM h WHERE contains(lower(word), needle) GROUP BY year, needle
"""

PARSE_NGRAM_LINES_SQL = f"""
WITH {_TOKENS_SQL}
SELECT tok[1:n - 3] AS words, year, volumes FROM p WHERE n IN (4, 5) AND volumes IS NOT NULL
"""

NGRAM_STATISTICS_SQL = NGRAM_SUBSTRING_MEAN_SQL.replace(
    "avg(volumes) AS avg_volumes", "count(*) AS n_values, avg(volumes) AS avg_volumes, stddev_pop(volumes) AS stddev_volumes"
)

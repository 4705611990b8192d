"""Projections, filters, joins, sorts and set operations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions import truncate_int


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (default all), drop ``drop``, then rename."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; bad text becomes NULL and fractional text truncates toward
    zero when the target is an integer type."""
    exprs = {}
    for name, typ in types.items():
        if typ in ("int", "integer", "bigint", "long", "smallint"):
            exprs[name] = truncate_int(name) if typ in ("int", "integer") else F.col(name).try_cast("double").try_cast(typ)
        else:
            exprs[name] = F.col(name).try_cast(typ)
    return df.withColumns(exprs)


def filter_valid_year(df: DataFrame, col: str, lo: int = 1, hi: int = 2020) -> DataFrame:
    """Keep rows whose ``col`` parses as an integer within [lo, hi]."""
    from fieldwork.functions import parse_int

    return df.filter(parse_int(F.col(col).cast("string")).between(lo, hi))


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Conjunction of equalities, e.g. ``{"arrest": "true"}``."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating longer text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def filter_in(df: DataFrame, col: str, values: Iterable[object], pad: int | None = None) -> DataFrame:
    """Membership in a list; with ``pad`` both sides are zero-padded first."""
    values = list(values)
    if pad is None:
        return df.filter(F.col(col).isin(values))
    padded = sorted({v if len(str(v)) >= pad else str(v).rjust(pad, "0") for v in map(str, values)})
    return df.filter(pad_code(col, pad).isin(padded))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range with either end open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.filter(cond)


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``cols`` (default all)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def match_substrings(df: DataFrame, words: str, needles: Sequence[str] = ("nu", "chi", "haw"),
                     lower: bool = True) -> DataFrame:
    """One row per (word position, needle contained in that word).

    A needle found in two words of a row gives two rows; a needle found
    twice in one word gives one. Adds a ``needle`` column and drops ``words``.
    The needle test is a fixed array of ``contains`` expressions, which stays
    inside generated code (a lambda over the needle list would not).
    """
    exploded = df.select("*", F.explode(words).alias("_word")).drop(words)
    word = F.lower(F.col("_word")) if lower else F.col("_word")
    hits = F.array(*[F.when(word.contains(n), F.lit(n)) for n in needles])
    out = exploded.select("*", F.explode(hits).alias("needle")).drop("_word")
    return out.filter(F.col("needle").isNotNull())


def attach_group_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Each row with its own group's min, max, mean and sum of ``value``.

    Rows with a NULL key drop, as in an inner join to the group table. The
    statistics are aggregated first (partial aggregation inside each task,
    so a key holding a large share of the rows is reduced before any
    shuffle) and then joined back; the group table has one row per key, and
    adaptive execution broadcasts it or splits a skewed join partition.
    """
    from fieldwork.operators.stats import group_stats

    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = df.filter(cond)
    return rows.join(group_stats(rows, keys, value, prefix), list(keys), "inner")


def join_features(df: DataFrame, features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join; rows without features drop out."""
    return df.join(features, list(keys), "inner")


def unordered_pairs(df: DataFrame, key: str, blocks: int | None = None) -> DataFrame:
    """Each pair of distinct keys once, the larger key first, with both rows'
    columns suffixed ``1`` and ``2``.

    Keys are hashed into ``blocks`` (by default as many as give one block pair
    for each of the session's shuffle partitions), and each block pair is an
    equi-join, so the quadratic work spreads over many tasks.
    """
    cols = df.columns
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if blocks is None:
        blocks = max(2, math.isqrt(tasks))
    # A left row of block i is copied to cells (i, 0..B-1), a right row of
    # block j to cells (0..B-1, j): every left/right pair meets in exactly one
    # cell. The explicit partitioning keeps small cells in tasks of their own.
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = df.select(*[F.col(c).alias(f"{c}1") for c in cols], F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_i"), every.alias("_j"))
    right = df.select(*[F.col(c).alias(f"{c}2") for c in cols], F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_j"), every.alias("_i"))
    left, right = (d.repartition(max(tasks, blocks * blocks), "_i", "_j") for d in (left, right))
    joined = left.join(right.hint("shuffle_hash"), ["_i", "_j"]).filter(F.col(f"{key}1") > F.col(f"{key}2"))
    return joined.select(*[F.col(f"{c}1") for c in cols], *[F.col(f"{c}2") for c in cols])


def sort_rows(df: DataFrame, by: Sequence[str | Column], descending: bool | Sequence[bool] = False) -> DataFrame:
    """Global sort; ``descending`` per column or for all."""
    if isinstance(descending, bool):
        descending = [descending] * len(by)
    order = []
    for c, d in zip(by, descending):
        c = F.col(c) if isinstance(c, str) else c
        order.append(c.desc() if d else c.asc())
    return df.orderBy(*order)


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tie_break``
    ascending. Planned as a distributed top-k (``TakeOrderedAndProject``)."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def append_summary(df: DataFrame, label: str, metric: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Append max, min and unweighted-mean rows of ``metric`` to a metric table."""
    names = names or {"max": "Max MAPE:", "min": "Min MAPE:", "avg": "Average MAPE:"}
    m = F.col(metric)
    summary = df.agg(
        F.max(m).alias("max"), F.min(m).alias("min"), F.avg(m).alias("avg")
    ).select(
        F.explode(
            F.array(
                *[F.struct(F.lit(names[k]).alias(label), F.col(k).alias(metric)) for k in ("max", "min", "avg")]
            )
        ).alias("s")
    ).select("s.*")
    return df.select(label, metric).unionByName(summary)

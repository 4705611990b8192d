"""Aggregations. All of them plan as partial plus final aggregation, so a
heavy key is pre-aggregated inside each map task before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT = "decimal(38,0)"


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Unweighted mean of ``value`` per key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name or f"avg_{value}"))


def population_stddev(df: DataFrame, value: str, name: str = "stddev") -> DataFrame:
    """Global standard deviation with divisor n, plus the row count."""
    return df.agg(F.count(value).alias("n_lines"), F.stddev_pop(value).alias(name))


def max_by_key(df: DataFrame, keys: Sequence[str], value: str, floor: float | None = 0.0,
               name: str | None = None) -> DataFrame:
    """Maximum per key, never below ``floor``; NULL and NaN never win.

    With ``floor=None`` the true maximum of the non-NaN values is returned.
    """
    v = F.when(~F.isnan(value), F.col(value))
    m = F.max(v)
    if floor is not None:
        m = F.coalesce(F.greatest(m, F.lit(floor)), F.lit(floor))
    return df.groupBy(*keys).agg(m.alias(name or f"max_{value}"))


def group_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Min, max, mean and sum of ``value`` per key in one pass (NULLs ignored)."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
        F.avg(v).alias(f"{prefix}avg"),
        F.sum(v).alias(f"{prefix}sum"),
    )


def mean_of_counts(df: DataFrame, key: str, period: str, name: str = "avg_events") -> DataFrame:
    """Counts per (period, key), averaged per key over the periods that have rows."""
    counts = df.groupBy(period, key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.avg("_n").alias(name))


def annualised_count(df: DataFrame, keys: Sequence[str], n_years: Column | int, name: str = "per_year") -> DataFrame:
    """Row count per key divided by ``n_years`` with integer division (zeros kept).

    ``n_years`` may be a column that is constant within each key, such as an
    era's length when the era is one of the keys.
    """
    years = n_years if isinstance(n_years, Column) else F.lit(n_years)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.first(years).alias("_years"))
    return counts.select(*keys, F.floor(F.col("_n") / F.col("_years")).cast("long").alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of ``cols`` (default all columns)."""
    return (df.select(*cols) if cols else df).distinct()


def distinct_count_expr(col: str) -> Column:
    """Exact number of distinct values, a missing value counting as one value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(distinct_count_expr(col).alias("n_distinct"))


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Total rows and rows matching each named predicate, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()],
    )


def value_range(df: DataFrame, col: str) -> DataFrame:
    """First and last value (compare timestamps, not their text)."""
    return df.agg(F.min(col).alias("first"), F.max(col).alias("last"))


def _missing_cell(field: T.StructField, falsy: bool, false_text: Sequence[str]) -> Column:
    c = F.col(field.name)
    dt = field.dataType
    strict = c.isNull()
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        strict = strict | F.isnan(c)
    if not falsy:
        return strict
    if isinstance(dt, T.NumericType):
        return strict | (c == 0)
    if isinstance(dt, T.BooleanType):
        return strict | ~c
    if isinstance(dt, T.StringType):
        broad = strict | (F.length(c) == 0)
        if field.name in false_text:
            broad = broad | (c == "false")
        return broad
    return strict


def missing_profile(df: DataFrame, false_text: Sequence[str] = ()) -> DataFrame:
    """Per column: ``n_null`` (NULL or NaN) and ``n_missing`` (also zero, false
    or empty text). ``false_text`` names text columns whose value ``false``
    means false. One aggregate pass, then an unpivot to one row per column."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(_missing_cell(f, False, false_text)).alias(f"{f.name}__null"))
        aggs.append(F.count_if(_missing_cell(f, True, false_text)).alias(f"{f.name}__missing"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__null").alias("n_null"),
                F.col(f"{f.name}__missing").alias("n_missing"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.inline(rows))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Per column, the exact number of distinct values (NULL counts as one).

    Each column is de-duplicated on its own, so every branch scans one Parquet
    column and shuffles only that column's distinct values after map-side
    de-duplication; NULL stays as one value of its own, and doubles
    group by value. This avoids the row-per-column ``Expand`` that many
    ``count(DISTINCT ...)`` aggregates in one select would plan.
    """
    parts = [
        df.select(c).distinct().agg(F.count(F.lit(1)).alias("n_distinct")).select(
            F.lit(c).alias("column_name"), F.col("n_distinct").cast("long")
        )
        for c in df.columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def percent_drop(df: DataFrame, period: str, start: int, end: int) -> DataFrame:
    """Counts of two periods and ``100 * (first - last) / first`` (NULL when first is 0)."""
    p = F.col(period)
    agg = df.filter(p.isin(start, end)).agg(
        F.count_if(p == start).alias("n_start"), F.count_if(p == end).alias("n_end")
    )
    return agg.withColumn(
        "pct_drop", F.try_divide(100.0 * (F.col("n_start") - F.col("n_end")), F.col("n_start").cast("double"))
    )


def series_moments(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: n, sum, sum of squares of ``value`` (as exact integers)."""
    v = F.col(value).cast("decimal(38,0)")
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("sx"), F.sum(v * v).alias("sxx")
    )


def pearson_exact(n: Column, sx1: Column, sxx1: Column, sx2: Column, sxx2: Column, sxy: Column) -> tuple[Column, Column]:
    """Pearson r from exact integer moments, and a flag for pairs to drop.

    With ``c = n*Sxy - Sx*Sy`` and ``v = n*Sxx - Sx^2``, a pair is undefined when
    either ``v`` is 0 and has r exactly 1 when ``c > 0`` and ``c^2 = v1*v2``;
    both decisions use DECIMAL(38,0) arithmetic, never rounded doubles.
    """
    dec = "decimal(38,0)"
    n = n.cast(dec)
    c = (n * sxy - sx1 * sx2).cast(dec)
    v1 = (n * sxx1 - sx1 * sx1).cast(dec)
    v2 = (n * sxx2 - sx2 * sx2).cast(dec)
    undefined = (v1 == 0) | (v2 == 0)
    perfect = (c > 0) & ((c * c).cast(dec) == (v1 * v2).cast(dec))
    r = c.cast("double") / F.sqrt(v1.cast("double") * v2.cast("double"))
    return r, undefined | perfect


def period_series(df: DataFrame, key: str, period: str, periods: Sequence[object]) -> DataFrame:
    """One row per key with its row count in each listed period as columns
    ``n0..n{k-1}`` (0 where it has none), plus exact moments ``sx``, ``sxx``.

    The periods are a parameter, so the pivot needs no pass to discover its
    columns; counts are partial-aggregated in each task before the shuffle.
    """
    periods = list(periods)
    counts = df.filter(F.col(period).isin(periods)).groupBy(key).agg(
        *[F.count_if(F.col(period) == p).cast("long").alias(f"n{i}") for i, p in enumerate(periods)]
    )
    ns = [F.col(f"n{i}").cast(_EXACT) for i in range(len(periods))]
    sx, sxx = ns[0], ns[0] * ns[0]
    for n in ns[1:]:
        sx, sxx = sx + n, sxx + n * n
    return counts.withColumns({"sx": sx.cast(_EXACT), "sxx": sxx.cast(_EXACT)})


def series_pair_corr(n_periods: int, left: str = "1", right: str = "2") -> tuple[Column, Column]:
    """Pearson r of two ``period_series`` rows whose columns carry the
    suffixes ``left`` and ``right``, and the flag for pairs to leave out."""
    sxy = None
    for i in range(n_periods):
        term = F.col(f"n{i}{left}").cast(_EXACT) * F.col(f"n{i}{right}").cast(_EXACT)
        sxy = term if sxy is None else sxy + term
    return pearson_exact(
        F.lit(n_periods), F.col(f"sx{left}"), F.col(f"sxx{left}"), F.col(f"sx{right}"), F.col(f"sxx{right}"), sxy
    )


def pairwise_correlation(df: DataFrame, key: str, period: str, periods: Sequence[object],
                         blocks: int | None = None) -> DataFrame:
    """Pearson r between the per-period count series of every pair of keys.

    Output ``{key}1`` (the larger key), ``{key}2`` and ``corr``, strongest
    first. Each key's series and moments are computed once; pairs are formed
    by ``unordered_pairs`` in block-pair equi-joins. Constant series and r exactly 1 are left out,
    decided on exact integer moments.
    """
    from fieldwork.operators.relational import unordered_pairs

    series = period_series(df, key, period, periods)
    pairs = unordered_pairs(series, key, blocks)
    r, drop = series_pair_corr(len(list(periods)))
    return (
        pairs.select(F.col(f"{key}1"), F.col(f"{key}2"), r.alias("corr"), drop.alias("_drop"))
        .filter(~F.col("_drop"))
        .drop("_drop")
        .orderBy(F.col("corr").desc(), f"{key}1", f"{key}2")
    )


def strongest_pairs(df: DataFrame, key: str, period: str, periods: Sequence[object], k: int) -> DataFrame:
    """The ``k`` pairs of ``pairwise_correlation`` with the highest r, without comparing all pairs.

    Scaled to length 1, two series lie closer the higher their r. Neighbours in one coordinate give ``k``
    pairs that show how far apart the best can be at most; then only series in adjoining cells of that width
    are compared. Equal r are recognised on exact integers and ordered by key. Output as there, with ``rank``.
    """
    series, size = period_series(df, key, period, periods), len(periods)
    spread = F.sqrt((size * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double") * size)
    scaled = series.where(size * F.col("sxx") != F.col("sx") * F.col("sx")).select(
        "*", *((size * F.col(f"n{i}") - F.col("sx").cast("double")) / spread for i in range(size))
    ).toDF(*series.columns, *(f"u{i}" for i in range(size)))
    scaled = scaled.checkpoint()
    r, drop = series_pair_corr(size)
    side = lambda n: F.struct(*(F.col(c).alias(f"{c}{n}") for c in series.columns))

    # Any k pairs will do here; the closer they lie, the fewer pairs are compared below.
    rough = [F.round(f"u{i}", 0) for i in range(size)]
    near = Window.partitionBy(*rough).orderBy("u0", key)
    later = F.array(*(F.lead("b", step).over(near) for step in range(1, 9)))
    chained = scaled.withColumn("b", side(2)).withColumn("later", later).select(side(1).alias("a"), F.explode("later").alias("b"))
    known = chained.where("b is not null").select("a.*", "b.*").where(~drop).select(r.alias("r")).orderBy(F.desc("r")).limit(k).agg(F.count("r"), F.min("r")).first()
    width = ((2 - 2 * known[1]) ** 0.5 if known[0] == k else 2.0) + 1e-6

    cells = [F.floor(F.col(f"u{i}") / width) for i in range(min(size, 3))]
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    left = scaled.select(side(1).alias("a"), *(c.alias(f"cell{i}") for i, c in enumerate(cells)))
    right = scaled.select(side(2).alias("b"), *(c.alias(f"cell{i}") for i, c in enumerate(cells)))
    for i in range(len(cells)):
        right = right.withColumn("step", F.explode(around)).withColumn(f"cell{i}", F.col(f"cell{i}") + F.col("step")).drop("step")
    pairs = left.join(right, [f"cell{i}" for i in range(len(cells))]).where(F.col(f"a.{key}1") > F.col(f"b.{key}2")).select("a.*", "b.*").where(~drop)

    # r squared to 36 digits, as two whole numbers; more than two different fractions of such counts need to differ.
    product = sum((F.col(f"n{i}1").cast(_EXACT) * F.col(f"n{i}2") for i in range(1, size)), F.col("n01").cast(_EXACT) * F.col("n02"))
    whole = lambda c: c.cast(_EXACT)
    c = whole(size * product - F.col("sx1") * F.col("sx2"))
    v = whole(whole(size * F.col("sxx1") - F.col("sx1") * F.col("sx1")) * whole(size * F.col("sxx2") - F.col("sx2") * F.col("sx2")))
    exact = pairs.select(f"{key}1", f"{key}2", r.alias("corr"), F.signum(c).cast("int").alias("sign"), whole(c * c * F.lit(10**18)).alias("top"), v.alias("v"))
    exact = exact.withColumns({"high": F.expr("sign * (top div v)"), "low": F.expr("sign * (cast((top % v) * 1000000000000000000BD as decimal(38,0)) div v)")})
    best = exact.orderBy(F.desc("high"), F.desc("low"), f"{key}1", f"{key}2").limit(k)
    order = Window.partitionBy().orderBy(F.desc("high"), F.desc("low"), f"{key}1", f"{key}2")
    return best.select(F.row_number().over(order).alias("rank"), f"{key}1", f"{key}2", "corr")


INTEGER = "^-?(0|[1-9][0-9]{0,17})$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def field_types(df: DataFrame, fields: Column) -> DataFrame:
    """What the fields of unnamed records hold, by position from 0 to the last that any record has.

    ``fields`` is an array of text. Every task types its own values, and the types of all tasks are
    merged: ``bigint`` if all values are integers of up to 18 digits, ``double`` if all are numbers, else
    ``string``; NULL without values. ``n_missing`` counts records in which the field is absent or empty,
    ``example_text`` is the smallest value that is no number. Numbers with needless leading zeros are text.
    """
    value = F.when(F.col("value") != "", F.col("value"))
    merged = (
        df.select(F.posexplode(fields).alias("position", "value"))
        .select("position", value.alias("value"), value.rlike(INTEGER).alias("integer"), value.rlike(NUMBER).alias("number"))
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("present"),
            F.count("value").alias("n_values"),
            F.count_if("integer").alias("n_integers"),
            F.count_if(~F.col("number")).alias("n_text"),
            F.min(F.when(~F.col("number"), F.col("value"))).alias("example_text"),
        )
    )
    # Every record has a first field, so the highest count is that of the records.
    records = F.max("present").over(Window.partitionBy())
    kind = F.when(F.col("n_values") == 0, None).when(F.col("n_text") > 0, "string").when(F.col("n_integers") == F.col("n_values"), "bigint").otherwise("double")
    return merged.select("position", kind.alias("inferred_type"), "n_values", (records - F.col("n_values")).alias("n_missing"), "n_text", "example_text")

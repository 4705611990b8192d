"""Column expressions used across the jobs.

Every function returns a native ``Column`` so that it stays inside
whole-stage code generation; none of them calls back into Python.
Spark runs in ANSI mode, so parsing uses the ``try_`` forms or a
pattern check before casting, and bad text becomes NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Event times in the incident extract: US month/day/year, 12-hour clock.
INCIDENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Plain decimal or scientific notation; rejects `nan`, `Infinity`, `1d`, `0x10`.
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Java's whitespace class, used to strip and split raw text lines.
WHITESPACE = r"\s"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: ColumnOrName) -> Column:
    """Text to DOUBLE when it is a plain or scientific number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_TEXT), c.try_cast("double"))


def parse_int(c: ColumnOrName) -> Column:
    """Text to INT when it is an optionally signed integer in range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def truncate_int(c: ColumnOrName) -> Column:
    """Number or numeric text to INT, truncated toward zero (12.7 -> 12, -12.7 -> -12)."""
    return _col(c).try_cast("double").try_cast("int")


def strip_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace (tabs included, unlike ``trim``)."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def strip_trailing_blanks(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), rf"{WHITESPACE}+$", "")


def squeeze_blanks(c: ColumnOrName) -> Column:
    """Strip both ends and reduce inner runs of blanks to one space."""
    return F.regexp_replace(strip_blanks(c), r"\s+", " ")


def first_token(c: ColumnOrName, sep: str = " ") -> Column:
    """Text before the first separator, or the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def normalise_text(c: ColumnOrName) -> Column:
    """Trimmed and lower-cased text."""
    return F.lower(strip_blanks(c))


def text_prefix(c: ColumnOrName, n: int) -> Column:
    """First ``n`` characters, e.g. the month (2) or date (10) of timestamp text."""
    return F.substring(_col(c), 1, n)


def join_label(cols: Iterable[ColumnOrName], sep: str = ",") -> Column:
    """Separator-joined label such as ``year,needle`` or ``2009-1``."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def parse_time(c: ColumnOrName, fmt: str = INCIDENT_TIME_FORMAT) -> Column:
    """Wall-clock text to TIMESTAMP_NTZ; NULL when it is not a real calendar time.

    ``try_to_timestamp`` alone would move times inside a daylight-saving gap,
    so it only decides validity and ``to_timestamp_ntz`` produces the value.
    """
    c = _col(c)
    valid = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_date_prefix(c: ColumnOrName) -> Column:
    """DATE from the first 10 characters (``yyyy-MM-dd``); NULL when invalid."""
    return F.try_to_date(text_prefix(c, 10), "yyyy-MM-dd")


def two_digits(c: ColumnOrName) -> Column:
    """Small non-negative integer as zero-padded two-character text."""
    return F.lpad(_col(c).cast("string"), 2, "0")


def hour_of_day(ts: ColumnOrName) -> Column:
    """Two-digit 24-hour text; 12 AM is ``00``."""
    return two_digits(F.hour(_col(ts)))


def month_text(ts: ColumnOrName) -> Column:
    """Two-digit month ``01``-``12``."""
    return two_digits(F.month(_col(ts)))


def day_of_week(ts: ColumnOrName) -> Column:
    """One character, ``0`` for Sunday through ``6`` for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("string")


def iso_week(ts: ColumnOrName) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(ts))


def year_month(ts: ColumnOrName) -> tuple[Column, Column]:
    """Calendar year and month as two INT columns."""
    return F.year(_col(ts)), F.month(_col(ts))


def fixed_bucket(c: ColumnOrName, width: int = 10) -> Column:
    """1..width -> 1, width+1..2*width -> 2, ...; 0 -> 0."""
    return F.ceil(_col(c) / F.lit(width)).cast("int")


def abs_pct_error(pred: ColumnOrName, actual: ColumnOrName) -> Column:
    """|pred - actual| / |actual| as a fraction; NULL when actual is 0 or NULL."""
    actual = _col(actual)
    return F.abs(F.try_divide(_col(pred) - actual, actual))


def next_integer(c: ColumnOrName) -> Column:
    """Truncate and add one (5.0 -> 6), as opposed to ``ceil``."""
    return _col(c).cast("long") + 1


def fill_blank(c: ColumnOrName, default: str) -> Column:
    """Empty text becomes ``default``; NULL stays NULL."""
    c = _col(c)
    return F.when(c == "", F.lit(default)).otherwise(c)


def extract_title(name: ColumnOrName) -> Column:
    """``Surname, Title. Given`` -> ``Title``.

    Deletes everything through the last ``", "`` and then everything from
    the next period on.
    """
    after_comma = F.regexp_replace(_col(name), r"^.*, ", "")
    return F.regexp_replace(after_comma, r"\..*$", "")


# Honorifics grouped for the survival models: rare titles, and French forms
# mapped to their English equivalents.
RARE_TITLES = ("Dona", "Lady", "the Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir", "Jonkheer")
TITLE_GROUPS: Mapping[str, tuple[str, ...]] = {
    "Rare Title": RARE_TITLES,
    "Miss": ("Mlle", "Ms"),
    "Mrs": ("Mme",),
}


def recode(c: ColumnOrName, groups: Mapping[str, Iterable[str]] = TITLE_GROUPS) -> Column:
    """Replace members of each group by the group's label; others unchanged."""
    c = _col(c)
    out = c
    for label, members in reversed(list(groups.items())):
        out = F.when(c.isin(list(members)), F.lit(label)).otherwise(out)
    return out


def rule_label(condition: Column | str, yes: str, no: str) -> Column:
    """Two-way label; a NULL condition takes the ``no`` label."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def size_band(cols: Iterable[ColumnOrName], bounds: tuple[int, int] = (1, 4)) -> Column:
    """Family size band from the sum of ``cols`` plus one.

    1 is ``single``, 2..bounds[1] is ``medium``, anything else (NULL too) ``large``.
    """
    size = family_size(cols)
    lo, hi = bounds
    return (
        F.when(size == lo, F.lit("single"))
        .when((size > lo) & (size <= hi), F.lit("medium"))
        .otherwise(F.lit("large"))
    )


def family_size(cols: Iterable[ColumnOrName]) -> Column:
    total = None
    for c in cols:
        total = _col(c) if total is None else total + _col(c)
    return (total + F.lit(1)).cast("int")


def initial_shard(c: ColumnOrName, bounds: str = "EJOT") -> Column:
    """Shard by first character, by code point: <= E -> 0, <= J -> 1, <= O -> 2,
    <= T -> 3, else 4. Empty text goes to 0, so digits land in 0 and lower-case
    or accented letters in the last shard."""
    first = F.substring(_col(c), 1, 1)
    out = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        out = F.when(first <= F.lit(bounds[i]), F.lit(i)).otherwise(out)
    return F.when(first == "", F.lit(0)).otherwise(out).cast("int")


def uniform_hash(seed: int, *cols: ColumnOrName) -> Column:
    """Deterministic pseudo-random number in [0, 1) from a seed and key columns.

    Unlike ``rand``, the value depends only on the row's key, never on row
    order or partitioning, so splits are reproducible on any cluster.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def text_equals(c: ColumnOrName, text: str) -> Column:
    """NULL-safe exact text comparison (NULL -> false)."""
    return F.coalesce(_col(c) == F.lit(text), F.lit(False))

"""Parsers for raw delimited text lines.

Each parser maps a ``line`` column to typed columns with native string
functions. A malformed line never fails the job: it yields NULL fields or
a rejection reason that the caller can count or keep apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions import (
    parse_double,
    parse_int,
    strip_blanks,
    strip_trailing_blanks,
)

# --- n-gram count lines -----------------------------------------------------

NGRAM_REASONS = ("bad_shape", "bad_volumes", "bad_year", "unigram", "bigram")


def ngram_tokens(line: Column) -> Column:
    """Strip trailing blanks, then split on runs of whitespace.

    A leading blank yields an empty first token, so such a line has the
    wrong shape, as with a plain Java ``split``.
    """
    return F.split(strip_trailing_blanks(line), r"\s+")


def parse_ngrams(lines: DataFrame, line: str = "line", keep_rejected: bool = False) -> DataFrame:
    """Typed n-gram rows: ``words`` (1 or 2), ``year`` (INT or NULL), ``volumes``.

    Four tokens make a unigram and five a bigram; the last three tokens are
    year, match count and volume count. ``shape_ok`` and ``volumes`` decide
    whether a line is usable; with ``keep_rejected`` the rejected lines stay
    in the output with a ``reason`` and the raw ``line``.
    """
    # The one-element explode computes the split once per line: without it
    # the optimizer inlines the split into every filter and projection that
    # reads a token.
    df = lines.select(F.col(line).alias("line"), F.explode(F.array(ngram_tokens(F.col(line)))).alias("_tok"))
    n = F.size("_tok")
    df = df.select(
        "line",
        F.when(n == 4, F.slice("_tok", 1, 1)).when(n == 5, F.slice("_tok", 1, 2)).alias("words"),
        parse_int(F.get("_tok", n - 3)).alias("year"),
        parse_double(F.get("_tok", n - 1)).alias("volumes"),
        n.alias("_n"),
    )
    reason = (
        F.when(~F.col("_n").isin(4, 5), F.lit("bad_shape"))
        .when(F.col("volumes").isNull(), F.lit("bad_volumes"))
        .when(~F.coalesce(F.col("year").between(1, 2020), F.lit(False)), F.lit("bad_year"))
        .when(F.col("_n") == 4, F.lit("unigram"))
        .otherwise(F.lit("bigram"))
    )
    df = df.withColumn("reason", reason)
    if keep_rejected:
        return df.drop("_n")
    return df.filter(F.col("_n").isin(4, 5) & F.col("volumes").isNotNull()).select("words", "year", "volumes")


# --- comma-separated catalogue records ---------------------------------------

# Positions of the fields a song job reads (0-based).
SONG_FIELDS: Mapping[str, int] = {"title": 0, "artist": 2, "duration": 3, "year": 165}
SONG_RECORD_WIDTH = 166


def parse_positional(lines: DataFrame, fields: Mapping[str, int], sep: str = ",", line: str = "line") -> DataFrame:
    """Pick fields by position from a plain split; quotes mean nothing.

    Fields are stripped of blanks. A missing field is NULL. ``_n_fields``
    holds the field count of each record.
    """
    parts = F.split(F.col(line), sep_pattern(sep), -1)
    cols = [strip_blanks(F.get(F.col("_parts"), pos)).alias(name) for name, pos in fields.items()]
    # As for n-gram lines, the one-element explode keeps the split from being
    # repeated in every expression that reads a field.
    split_once = lines.select(F.explode(F.array(parts)).alias("_parts"))
    return split_once.select(*cols, F.size("_parts").alias("_n_fields"))


def sep_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def parse_songs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed catalogue rows: title, artist, duration DOUBLE, year INT, plus
    ``_n_fields`` and the raw duration and year text for validation."""
    raw = parse_positional(lines, SONG_FIELDS, ",", line)
    return raw.select(
        "title",
        "artist",
        parse_double("duration").alias("duration"),
        parse_int("year").alias("year"),
        F.col("duration").alias("_duration_text"),
        F.col("year").alias("_year_text"),
        "_n_fields",
    )


def song_reason(songs: DataFrame) -> Column:
    """Validation reason of a parsed catalogue record, checks in order."""
    return (
        F.when(F.col("_n_fields") < SONG_RECORD_WIDTH, F.lit("short_record"))
        .when(F.col("duration").isNull(), F.lit("bad_duration"))
        .when(F.col("_year_text") == "0", F.lit("unknown_year"))
        .when(F.col("year").isNull(), F.lit("bad_year"))
        .otherwise(F.lit("ok"))
    )


# --- quoted CSV lines ----------------------------------------------------------


def parse_quoted_csv(lines: DataFrame, schema: T.StructType, header_first_field: str | None = "ID",
                     line: str = "line") -> DataFrame:
    """Split CSV text lines on commas outside double quotes into typed columns,
    dropping header lines recognised by their first field."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if header_first_field is not None:
        first = F.regexp_replace(F.substring_index(F.col(line), ",", 1), '"', "")
        lines = lines.filter(F.coalesce(first != header_first_field, F.lit(True)))
    return lines.select(F.from_csv(F.col(line), ddl, {"escape": '"', "mode": "PERMISSIVE"}).alias("r")).select("r.*")


def split_quoted(line: Column, sep: str = ",") -> Column:
    """Fields of a line, cut at each separator that an even number of double quotes follows.

    Blanks around a field go, then one enclosing pair of quotes. Runs through the line once, however
    many fields it has.
    """
    between = F.split(line, '"')
    # An even number of quotes follows the parts that are an even number of parts from the end.
    marked = F.transform(between, lambda part, i: F.when((F.size(between) - 1 - i) % 2 == 0, F.replace(part, F.lit(sep), F.lit("\n"))).otherwise(part))
    fields = F.transform(F.split(F.array_join(marked, '"'), "\n"), lambda f: F.trim(f))
    return F.transform(fields, lambda f: F.when(f.rlike('(?s)^".*"$') & (F.length(f) > 1), F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f))


def lines_of(df: DataFrame, cols: Sequence[str], sep: str = "\t") -> DataFrame:
    """Render rows as separator-joined text lines (NULL fields become empty)."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value"))

"""Input schemas and readers.

Tables are read with declared schemas, never inferred, so a job's plan is
fixed before any file is opened and Parquet scans read only the columns
a job selects (``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.session import table_path

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()

# Raw incident extract: text columns keep their source form.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("case_number", _S),
        T.StructField("date", _S),
        T.StructField("block", _S),
        T.StructField("iucr", _S),
        T.StructField("primary_type", _S),
        T.StructField("description", _S),
        T.StructField("location_description", _S),
        T.StructField("arrest", _S),
        T.StructField("domestic", _S),
        T.StructField("beat", _S),
        T.StructField("district", _S),
        T.StructField("ward", _I),
        T.StructField("community_area", _I),
        T.StructField("fbi_code", _S),
        T.StructField("x_coordinate", _I),
        T.StructField("y_coordinate", _I),
        T.StructField("year", _I),
        T.StructField("updated_on", _TS),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
    ]
)
INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

OFFENSE_CODE_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in ("iucr", "primary_type", "description", "fbi_code", "index_code")]
)

BEAT_ADJACENCY_SCHEMA = T.StructType(
    [T.StructField("beat", _S), T.StructField("neighbor_beat", _S), T.StructField("shared_edge_m", _D)]
)

LINE_SCHEMA = T.StructType([T.StructField("line", _S)])

# The 28 integer signals of a trade bar.
BAR_SIGNALS = [
    "var12", "var13", "var14", "var15", "var16", "var17", "var18",
    "var23", "var24", "var25", "var26", "var27", "var28",
    "var34", "var35", "var36", "var37", "var38",
    "var45", "var46", "var47", "var48",
    "var56", "var57", "var58",
    "var67", "var68",
    "var78",
]

TRADE_BAR_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", _L),
        T.StructField("time_stamp", _S),
        T.StructField("bar_num", _I),
        T.StructField("direction", _S),
        T.StructField("profit", _D),
    ]
    + [T.StructField(v, _I) for v in BAR_SIGNALS]
)

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", _L),
        T.StructField("Survived", _I),
        T.StructField("Pclass", _I),
        T.StructField("Name", _S),
        T.StructField("Sex", _S),
        T.StructField("Age", _D),
        T.StructField("SibSp", _I),
        T.StructField("Parch", _I),
        T.StructField("Ticket", _S),
        T.StructField("Fare", _D),
        T.StructField("Cabin", _S),
        T.StructField("Embarked", _S),
    ]
)

# Options for writing and reading CSV that gives back every value as it was.
PUBLISHED_CSV = {
    "escape": '"', "quoteAll": True, "multiLine": True, "nullValue": "\\N", "emptyValue": "", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "maxCharsPerColumn": -1, "mode": "FAILFAST",
}

# Values may hold line breaks, so one task reads a whole file. Writers start a new one after this many rows.
PUBLISHED_FILE_ROWS = 200_000

SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_updates": INCIDENT_SCHEMA,
    "offense_codes": OFFENSE_CODE_SCHEMA,
    "beat_adjacency": BEAT_ADJACENCY_SCHEMA,
    "ngram_lines": LINE_SCHEMA,
    "song_lines": LINE_SCHEMA,
    "trade_bars": TRADE_BAR_SCHEMA,
    "passengers": PASSENGER_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Headered CSV. Without a schema every column is read as text, to be cast
    explicitly later; quoted fields may contain the separator."""
    reader = spark.read.option("header", True).option("escape", '"').options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_published_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    r"""Headered CSV without changing a value.

    Every value is quoted and a quote inside one is doubled, so separators, backslashes, blanks and
    line breaks belong to the value. ``\N`` stands for NULL, which keeps empty text apart from it.
    Times without a zone are read to the microsecond.
    """
    return read_csv(spark, path, schema, **PUBLISHED_CSV)


def read_damaged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV as ``read_published_csv`` reads it, which keeps damaged records instead of failing.

    A damaged record has NULL in all columns of ``schema``; ``reason`` says what is wrong (``short_record``,
    ``long_record``, or ``bad_value`` for a value that does not fit its type) and ``raw_record`` is its text.
    Both are NULL for good records.
    """
    raw, names = "raw_record", [f.name for f in schema.fields]
    wanted = T.StructType([*schema.fields, T.StructField(raw, T.StringType())])
    rows = read_csv(spark, path, wanted, **PUBLISHED_CSV | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": raw})
    separators = F.regexp_count(F.regexp_replace(raw, '"[^"]*+"', ""), F.lit(","))
    reason = (
        F.when(F.col(raw).isNull(), F.lit(None))
        .when(separators < len(names) - 1, "short_record")
        .when(separators > len(names) - 1, "long_record")
        .otherwise("bad_value")
    )
    # The reader only tests the columns that a query uses, so the reason has to use them all; the condition always holds.
    used = F.when(F.pmod(F.hash(*names), F.lit(1)) == 0, reason)
    return rows.select(*(F.when(F.col(raw).isNull(), F.col(c)).alias(c) for c in names), used.alias("reason"), raw)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headered CSV with inferred column types (costs an extra pass over the file)."""
    return spark.read.option("header", True).option("inferSchema", True).options(**options).csv(path)

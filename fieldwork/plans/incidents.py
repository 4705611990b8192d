"""Incident-report jobs: load and validate the raw extract, merge newer
extracts, profile the table, and the seasonal, arrest and hot-spot reports.

Each job comes in two layers: a function of DataFrames that declares the
plan, and a function of ``(spark, root)`` that reads the tables stored below
``root`` and runs it. Reference SQL (DuckDB dialect, tables as views under
their own names) sits beside the jobs whose result it states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions import (
    day_of_week,
    first_token,
    hour_of_day,
    month_text,
    parse_time,
    squeeze_blanks,
    strip_blanks,
    text_equals,
    text_prefix,
)
from fieldwork.operators.relational import top_k
from fieldwork.operators.stats import distinct_profile, mean_of_counts, missing_profile
from fieldwork.session import job_folder
from fieldwork.sources.sinks import read_written, version_path, versions
from fieldwork.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA, read_table

# Columns of the typed incident table, in output order.
TYPED_COLUMNS = [
    "id", "event_time", "case_number", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward", "community_area",
    "fbi_code", "x_coordinate", "y_coordinate", "year", "updated_on", "latitude", "longitude",
]

_TYPES = {f.name: f.dataType for f in INCIDENT_SCHEMA.fields} | {
    "event_time": T.TimestampNTZType(), "arrest": T.BooleanType(), "domestic": T.BooleanType(),
}
TYPED_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in TYPED_COLUMNS])
QUARANTINE_SCHEMA = "id long, raw_date string, reason string"

# DuckDB expression for a usable event time, shared by the reference SQL below.
USABLE_TIME_SQL = "try_strptime(date, '%m/%d/%Y %I:%M:%S %p')"


def bool_text(c: str) -> Column:
    """``true``/``false`` text as BOOLEAN; any other text is NULL."""
    return F.when(F.col(c) == "true", F.lit(True)).when(F.col(c) == "false", F.lit(False))


def with_event_time(incidents: DataFrame) -> DataFrame:
    """Add ``event_time``: the parsed wall-clock time, NULL when unusable.

    The one-element ``explode`` keeps the optimizer from copying the parse
    into every filter and expression that reads the column.
    """
    return incidents.select("*", F.explode(F.array(parse_time("date"))).alias("event_time"))


def usable_incidents(incidents: DataFrame) -> DataFrame:
    """Rows whose date is a real calendar time, with ``event_time`` added."""
    return with_event_time(incidents).filter(F.col("event_time").isNotNull())


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Typed-table rows of raw rows that carry ``event_time``: usable dates
    only, arrest and domestic as BOOLEAN, other columns unchanged."""
    return parsed.filter(F.col("event_time").isNotNull()).select(
        *[bool_text(c).alias(c) if c in ("arrest", "domestic") else F.col(c) for c in TYPED_COLUMNS]
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of raw rows that carry ``event_time``: id, the raw date
    text, and ``missing_date`` (NULL or blank) or ``bad_date``."""
    missing = F.coalesce(strip_blanks("date") == "", F.lit(True))
    return parsed.filter(F.col("event_time").isNull()).select(
        "id",
        F.col("date").alias("raw_date"),
        F.when(missing, F.lit("missing_date")).otherwise(F.lit("bad_date")).alias("reason"),
    )


# --- load and quarantine -------------------------------------------------------


def typed_incidents(incidents: DataFrame) -> DataFrame:
    """Distinct raw rows with a usable date, typed: event time as TIMESTAMP_NTZ,
    arrest and domestic as BOOLEAN, everything else copied unchanged."""
    return typed_rows(with_event_time(incidents.dropDuplicates()))


def quarantined_incidents(incidents: DataFrame) -> DataFrame:
    """Distinct raw rows with an unusable date: id, raw_date, reason.

    The few rows concerned are picked before copies are removed, so that the others are not shuffled.
    """
    return quarantine_rows(with_event_time(incidents).filter(F.col("event_time").isNull()).dropDuplicates())


def write_quarantine(incidents: DataFrame, path: str) -> None:
    """Write the distinct rows with an unusable date; a rerun replaces them."""
    quarantined_incidents(incidents).write.mode("overwrite").parquet(path)


def write_incident_tables(incidents: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed table (partitioned by year) and the quarantine beside it.

    Copies of a row share its date, so rows are split by usable date first and
    each side is de-duplicated by itself. Writes overwrite, so a rerun after a
    stop replaces the outputs.
    """
    typed_path, quarantine_path = f"{out_dir}/incidents_typed", f"{out_dir}/incidents_quarantine"
    typed = typed_rows(with_event_time(incidents)).dropDuplicates()
    # Tasks of even size that hold few years each, so that years get few files.
    even = incidents.sparkSession.sql("SELECT /*+ REBALANCE(year) */ * FROM {typed}", typed=typed)
    even.write.mode("overwrite").partitionBy("year").parquet(typed_path)
    write_quarantine(incidents, quarantine_path)
    return typed_path, quarantine_path


def load_incidents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw extract into the typed table below ``out_dir`` and return the written table."""
    typed_path, _ = write_incident_tables(read_table(spark, root, "incidents"), out_dir or job_folder(spark, "load_incidents"))
    return read_written(spark, typed_path, TYPED_SCHEMA).select(*TYPED_COLUMNS)


def quarantine_incidents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows that the load sets aside, with the reason, and return them."""
    path = f"{out_dir or job_folder(spark, 'quarantine_incidents')}/incidents_quarantine"
    write_quarantine(read_table(spark, root, "incidents"), path)
    return read_written(spark, path, QUARANTINE_SCHEMA)


TYPED_INCIDENTS_SQL = f"""
SELECT DISTINCT id, {USABLE_TIME_SQL} AS event_time, case_number, block, iucr, primary_type, description,
  location_description,
  CASE arrest WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
  CASE domestic WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
  beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on,
  latitude, longitude
FROM incidents WHERE {USABLE_TIME_SQL} IS NOT NULL
"""

QUARANTINED_INCIDENTS_SQL = f"""
SELECT DISTINCT id, date AS raw_date,
  CASE WHEN date IS NULL OR trim(date) = '' THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM incidents WHERE {USABLE_TIME_SQL} IS NULL
"""


# --- merging a newer extract ----------------------------------------------------


def merge_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``base`` by id.

    The winner per id is the row with the greatest ``updated_on``; on a tie
    the update wins. Planned as one shuffle by id with a top-1 window, which
    Spark trims per partition before the shuffle (``WindowGroupLimit``).
    """
    both = base.select(*INCIDENT_COLUMNS, F.lit(0).alias("_src")).unionByName(
        updates.select(*INCIDENT_COLUMNS, F.lit(1).alias("_src"))
    )
    w = Window.partitionBy("id").orderBy(F.col("updated_on").desc(), F.col("_src").desc())
    return both.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*INCIDENT_COLUMNS)


def merge_into(base: DataFrame, updates: DataFrame, table_dir: str, number: int | None = None) -> DataFrame:
    """Merge ``updates`` into the newest version of the table in ``table_dir`` and write the next version.

    As long as the table has none, ``base`` is merged into. A version counts
    once it is written completely, and earlier ones stay until then: a run that
    stops half-way changes nothing. With ``number`` given, a repeated run
    replaces that version, starting again from the one before.
    """
    spark = base.sparkSession
    done = [v for v in versions(spark, table_dir) if number is None or v < number]
    if done:
        base = spark.read.schema(INCIDENT_SCHEMA).parquet(version_path(table_dir, done[-1]))
    path = version_path(table_dir, number if number is not None else done[-1] + 1 if done else 0)
    merge_updates(base, updates).write.mode("overwrite").parquet(path)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path)


def merge_incident_updates(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the newer extract into the incident table, which ``table_dir`` keeps from run to run."""
    return merge_into(
        read_table(spark, root, "incidents"),
        read_table(spark, root, "incident_updates"),
        table_dir or job_folder(spark, "incident_table"),
    )


MERGED_INCIDENTS_SQL = """
SELECT * EXCLUDE (_src, _rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, _src DESC) AS _rank
  FROM (SELECT *, 0 AS _src FROM incidents UNION ALL SELECT *, 1 AS _src FROM incident_updates)
) WHERE _rank = 1
"""


def update_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """What a merge would do to each id of the newer extract: ``new``, ``corrected`` or ``unchanged``.

    ``changed_columns`` names, in table order, the columns in which the winning row differs from the
    base row. Each extract is shuffled once; the newest update of each id is kept in a hash table, so
    that the much larger base streams past it and is never sorted.
    """
    compared = [c for c in INCIDENT_COLUMNS if c not in ("id", "updated_on")]
    w = Window.partitionBy("id").orderBy(F.col("updated_on").desc())
    newest = updates.select(*INCIDENT_COLUMNS).withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    old = base.select("id", *(F.col(c).alias(f"_old_{c}") for c in INCIDENT_COLUMNS if c != "id"), F.lit(True).alias("_known"))
    both = newest.hint("shuffle_hash").join(old, "id", "left")
    # The base row stays if it is the more recent one; a missing time counts as the earliest.
    stays = F.coalesce(F.col("_old_updated_on") > F.col("updated_on"), F.col("updated_on").isNull() & F.col("_old_updated_on").isNotNull())
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in compared]), lambda c: c.isNotNull())
    known = F.col("_known").isNotNull()
    rows = both.select("id", known.alias("_known"), F.when(known & ~stays, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    status = F.when(~F.col("_known"), "new").when(F.size("changed_columns") > 0, "corrected").otherwise("unchanged")
    return rows.select("id", status.alias("status"), "changed_columns").dropDuplicates(["id"])


def incident_update_changes(spark: SparkSession, root: str) -> DataFrame:
    return update_changes(read_table(spark, root, "incidents"), read_table(spark, root, "incident_updates"))


INCIDENT_UPDATE_CHANGES_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM incidents), m AS ({MERGED_INCIDENTS_SQL}),
j AS (SELECT m.id, b.id IS NOT NULL AS known, list_filter([
  {", ".join(f"CASE WHEN m.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in INCIDENT_COLUMNS if c not in ("id", "updated_on"))}
  ], lambda x: x IS NOT NULL) AS diff
  FROM m LEFT JOIN b ON b.id = m.id WHERE m.id IN (SELECT id FROM incident_updates))
SELECT id, CASE WHEN NOT known THEN 'new' WHEN len(diff) > 0 THEN 'corrected' ELSE 'unchanged' END AS status,
  CASE WHEN known THEN diff ELSE [] END AS changed_columns
FROM j
"""


def current_incident_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the current version of each incident, typed, with its code's seriousness index.

    Current rows with an unusable date are written beside it, with the reason.
    """
    out_dir = out_dir or job_folder(spark, "current_incident_table")
    merged = merge_updates(read_table(spark, root, "incidents"), read_table(spark, root, "incident_updates"))
    codes = read_table(spark, root, "offense_codes").select("iucr", "index_code").dropDuplicates(["iucr"])
    # Both outputs read the merged rows, which are written once.
    merged_path = f"{job_folder(spark, 'merged_incidents')}/merged"
    parsed = with_event_time(merged)
    parsed.write.parquet(merged_path)
    parsed = spark.read.schema(parsed.schema).parquet(merged_path)
    quarantine_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/current_quarantine")
    typed = typed_rows(parsed).join(codes, "iucr", "left").select(*TYPED_COLUMNS, "index_code")
    typed.write.mode("overwrite").parquet(f"{out_dir}/current_incidents")
    return spark.read.schema(typed.schema).parquet(f"{out_dir}/current_incidents")


CURRENT_INCIDENT_TABLE_SQL = f"""
SELECT id, {USABLE_TIME_SQL} AS event_time, case_number, block, m.iucr, primary_type, description, location_description,
  CASE arrest WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
  CASE domestic WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
  beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude,
  index_code
FROM ({MERGED_INCIDENTS_SQL}) m LEFT JOIN (SELECT iucr, index_code FROM offense_codes) o ON o.iucr = m.iucr
WHERE {USABLE_TIME_SQL} IS NOT NULL
"""


# --- profiles --------------------------------------------------------------------


def row_counts(incidents: DataFrame) -> DataFrame:
    """Raw rows, distinct rows, ids, arrests and unusable dates, in one row.

    The two distinct counts are separate de-duplications (whole rows; the id
    column alone), each with map-side partial aggregation, instead of one
    aggregate whose ``Expand`` copies every row once per distinct count. The
    three one-row results are stacked and folded into a single row.
    """
    totals = with_event_time(incidents).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(text_equals("arrest", "true")).alias("n_arrests"),
        F.count_if(F.col("event_time").isNull()).alias("n_unusable_date"),
    )
    rows = incidents.dropDuplicates().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    ids = incidents.select("id").distinct().agg(F.count(F.lit(1)).alias("n_ids"))
    stacked = totals.unionByName(rows, allowMissingColumns=True).unionByName(ids, allowMissingColumns=True)
    cols = ["n_rows", "n_distinct_rows", "n_ids", "n_arrests", "n_unusable_date"]
    return stacked.agg(*[F.max(c).cast("long").alias(c) for c in cols])


def incident_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts(read_table(spark, root, "incidents"))


INCIDENT_ROW_COUNTS_SQL = f"""
SELECT count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS n_distinct_rows,
  count(DISTINCT id) AS n_ids,
  count(*) FILTER (WHERE arrest = 'true') AS n_arrests,
  count(*) FILTER (WHERE {USABLE_TIME_SQL} IS NULL) AS n_unusable_date
FROM incidents
"""


def incident_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column, strictly and broadly."""
    return missing_profile(read_table(spark, root, "incidents"), false_text=("arrest", "domestic"))


def incident_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value."""
    return distinct_profile(read_table(spark, root, "incidents"))


def _missing_sql() -> str:
    parts = []
    for f in INCIDENT_SCHEMA.fields:
        c, t = f.name, f.dataType.simpleString()
        strict = f"{c} IS NULL" + (f" OR isnan({c})" if t == "double" else "")
        if t in ("int", "bigint", "double"):
            broad = f"{strict} OR {c} = 0"
        elif t == "string":
            broad = f"{strict} OR length({c}) = 0" + (f" OR {c} = 'false'" if c in ("arrest", "domestic") else "")
        else:
            broad = strict
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {strict}) AS n_null, "
            f"count(*) FILTER (WHERE {broad}) AS n_missing FROM incidents"
        )
    return "\nUNION ALL ".join(parts)


INCIDENT_MISSING_PROFILE_SQL = _missing_sql()

INCIDENT_DISTINCT_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT "
    f"AS n_distinct FROM incidents"
    for c in INCIDENT_COLUMNS
)


def date_range(incidents: DataFrame) -> DataFrame:
    return usable_incidents(incidents).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("n_usable"),
    )


def incident_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and latest event time, compared as times."""
    return date_range(read_table(spark, root, "incidents"))


INCIDENT_DATE_RANGE_SQL = f"""
SELECT min(t) AS first_event, max(t) AS last_event, count(t) AS n_usable
FROM (SELECT {USABLE_TIME_SQL} AS t FROM incidents)
"""


def unknown_codes(incidents: DataFrame, updates: DataFrame, codes: DataFrame) -> DataFrame:
    """Offence codes in either extract that the lookup does not list, with row counts.

    Codes are counted first (partial aggregation), so the anti-join sees one
    row per code instead of one per incident.
    """
    used = incidents.select("iucr").unionAll(updates.select("iucr")).groupBy("iucr").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    known = codes.select("iucr").filter(F.col("iucr").isNotNull())
    return used.join(known, "iucr", "left_anti")


def incident_unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    return unknown_codes(
        read_table(spark, root, "incidents"),
        read_table(spark, root, "incident_updates"),
        read_table(spark, root, "offense_codes"),
    )


INCIDENT_UNKNOWN_CODES_SQL = """
SELECT iucr, count(*) AS n_rows
FROM (SELECT iucr FROM incidents UNION ALL SELECT iucr FROM incident_updates) u
WHERE NOT EXISTS (SELECT 1 FROM offense_codes o WHERE o.iucr = u.iucr)
GROUP BY iucr
"""


# --- seasonal and arrest reports -----------------------------------------------------


def monthly_average(incidents: DataFrame) -> DataFrame:
    """Per calendar month, the mean count over the years in which it has rows.

    The month is the first two characters of the date text, so a date that
    is unusable for other reasons still counts under its leading characters.
    """
    rows = incidents.filter(F.col("date").isNotNull() & (F.col("date") != "")).select(
        "year", text_prefix("date", 2).alias("month")
    )
    return mean_of_counts(rows, "month", "year").orderBy("month")


def monthly_average_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Seasonality of incidents: average rows per (year, month), by month."""
    return monthly_average(read_table(spark, root, "incidents"))


MONTHLY_AVERAGE_INCIDENTS_SQL = """
SELECT month, avg(n)::DOUBLE AS avg_events FROM (
  SELECT year, substr(date, 1, 2) AS month, count(*) AS n
  FROM incidents WHERE date IS NOT NULL AND date <> ''
  GROUP BY year, month
) GROUP BY month ORDER BY month
"""


def arrest_share_by_month(incidents: DataFrame) -> DataFrame:
    rows = usable_incidents(incidents).select(month_text("event_time").alias("month"), "arrest")
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(text_equals("arrest", "true")).alias("n_arrests"),
    ).withColumn("arrest_share", F.col("n_arrests") / F.col("n_events")).orderBy("month")


def monthly_arrest_share(spark: SparkSession, root: str) -> DataFrame:
    return arrest_share_by_month(read_table(spark, root, "incidents"))


MONTHLY_ARREST_SHARE_SQL = f"""
SELECT month, count(*) AS n_events, count(*) FILTER (WHERE arrest = 'true') AS n_arrests,
  (count(*) FILTER (WHERE arrest = 'true'))::DOUBLE / count(*) AS arrest_share
FROM (SELECT strftime({USABLE_TIME_SQL}, '%m') AS month, arrest FROM incidents
      WHERE {USABLE_TIME_SQL} IS NOT NULL)
GROUP BY month
"""


def arrests(incidents: DataFrame) -> DataFrame:
    """Arrest rows with a usable date (exact repeats count each time)."""
    return usable_incidents(incidents.filter(F.col("arrest") == "true"))


def count_desc(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(key))


def arrests_by(incidents: DataFrame, unit: str) -> DataFrame:
    """Arrest counts per hour, weekday or month, busiest first."""
    exprs = {
        "hour": hour_of_day("event_time"),
        "weekday": day_of_week("event_time"),
        "month": month_text("event_time"),
    }
    return count_desc(arrests(incidents).select(exprs[unit].alias(unit)), unit)


def arrests_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return arrests_by(read_table(spark, root, "incidents"), "hour")


def arrests_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return arrests_by(read_table(spark, root, "incidents"), "weekday")


def arrests_by_month(spark: SparkSession, root: str) -> DataFrame:
    return arrests_by(read_table(spark, root, "incidents"), "month")


def _arrests_by_sql(unit: str, expr: str) -> str:
    return f"""
SELECT {expr} AS {unit}, count(*) AS n
FROM (SELECT {USABLE_TIME_SQL} AS t FROM incidents WHERE arrest = 'true') WHERE t IS NOT NULL
GROUP BY 1 ORDER BY n DESC, 1
"""


ARRESTS_BY_HOUR_SQL = _arrests_by_sql("hour", "strftime(t, '%H')")
ARRESTS_BY_WEEKDAY_SQL = _arrests_by_sql("weekday", "dayofweek(t)::VARCHAR")
ARRESTS_BY_MONTH_SQL = _arrests_by_sql("month", "strftime(t, '%m')")


# Parts of the day by 24-hour clock: (name, first hour, last hour).
DAY_PARTS = (("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23))


def part_of_day(ts: Column) -> Column:
    """Name of the part of the day of a timestamp, by ``DAY_PARTS``."""
    h = F.hour(ts)
    out = F.lit(None).cast("string")
    for name, lo, hi in reversed(DAY_PARTS):
        out = F.when(h.between(lo, hi), F.lit(name)).otherwise(out)
    return out


def arrests_by_day_part(incidents: DataFrame) -> DataFrame:
    """Arrests with a usable date per part of the day, busiest first."""
    return count_desc(arrests(incidents).select(part_of_day(F.col("event_time")).alias("part_of_day")), "part_of_day")


def arrests_by_part_of_day(spark: SparkSession, root: str) -> DataFrame:
    return arrests_by_day_part(read_table(spark, root, "incidents"))


ARRESTS_BY_PART_OF_DAY_SQL = _arrests_by_sql(
    "part_of_day",
    "CASE WHEN hour(t) < 6 THEN 'night' WHEN hour(t) < 12 THEN 'morning' "
    "WHEN hour(t) < 18 THEN 'afternoon' ELSE 'evening' END",
)


def weekday_hour_counts(incidents: DataFrame) -> DataFrame:
    """Incidents with a usable date per (weekday, hour) cell, repeats counting."""
    rows = usable_incidents(incidents).select(
        day_of_week("event_time").alias("weekday"), hour_of_day("event_time").alias("hour")
    )
    return rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n")).orderBy("weekday", "hour")


def incident_weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_counts(read_table(spark, root, "incidents"))


INCIDENT_WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT dayofweek(t)::VARCHAR AS weekday, strftime(t, '%H') AS hour, count(*) AS n
FROM (SELECT {USABLE_TIME_SQL} AS t FROM incidents) WHERE t IS NOT NULL
GROUP BY ALL ORDER BY weekday, hour
"""


def beat_year_table(incidents: DataFrame) -> DataFrame:
    """Rows per (beat, year column), every row counting; the yearly series per beat."""
    return incidents.groupBy("beat", "year").agg(F.count(F.lit(1)).alias("n")).orderBy("beat", "year")


def beat_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return beat_year_table(read_table(spark, root, "incidents"))


BEAT_YEAR_COUNTS_SQL = "SELECT beat, year, count(*) AS n FROM incidents GROUP BY ALL ORDER BY beat, year"


# --- hot spots --------------------------------------------------------------------------


def top_block_prefixes(incidents: DataFrame, years=(2017, 2018, 2019), k: int = 10) -> DataFrame:
    """The ``k`` house-number prefixes with the most rows in ``years``."""
    rows = incidents.filter(F.col("year").isin(list(years))).select(first_token("block").alias("block_key"))
    counts = rows.groupBy("block_key").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", k, ["block_key"])


def top_blocks(spark: SparkSession, root: str) -> DataFrame:
    return top_block_prefixes(read_table(spark, root, "incidents"))


TOP_BLOCKS_SQL = """
SELECT CASE WHEN strpos(block, ' ') > 0 THEN substr(block, 1, strpos(block, ' ') - 1) ELSE block END AS block_key,
  count(*) AS n
FROM incidents WHERE year IN (2017, 2018, 2019)
GROUP BY 1 ORDER BY n DESC, block_key LIMIT 10
"""


def top_full_addresses(incidents: DataFrame, years=(2017, 2018, 2019), k: int = 10) -> DataFrame:
    """The ``k`` blank-normalised block addresses with the most rows in ``years``."""
    rows = incidents.filter(F.col("year").isin(list(years))).select(squeeze_blanks("block").alias("address"))
    counts = rows.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", k, ["address"])


def top_addresses(spark: SparkSession, root: str) -> DataFrame:
    return top_full_addresses(read_table(spark, root, "incidents"))


TOP_ADDRESSES_SQL = r"""
SELECT regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS address, count(*) AS n
FROM incidents WHERE year IN (2017, 2018, 2019)
GROUP BY 1 ORDER BY n DESC, address LIMIT 10
"""


def approx_distinct_blocks(incidents: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct block texts per beat.

    By default the count is exact, by two-level aggregation: (beat, block)
    pairs are de-duplicated with map-side partial aggregation, then counted
    per beat, so only distinct pairs are shuffled. The number of addresses
    of a city is small, so this costs about as much as a sketch while
    keeping every beat's error at zero; small beats are where a
    HyperLogLog++ register collision would break a 5% bound. With ``rsd``,
    a HyperLogLog++ sketch of that relative standard deviation is used
    instead, for inputs whose distinct pairs are too many to shuffle.
    """
    rows = incidents.filter(F.col("block").isNotNull())
    if rsd is not None:
        est = F.approx_count_distinct("block", rsd)
        return rows.groupBy("beat").agg(est.cast("double").alias("est_blocks"))
    pairs = rows.select("beat", "block").distinct()
    return pairs.groupBy("beat").agg(F.count(F.lit(1)).cast("double").alias("est_blocks"))


def approx_distinct_blocks_by_beat(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_blocks(read_table(spark, root, "incidents"))


APPROX_DISTINCT_BLOCKS_BY_BEAT_SQL = """
SELECT beat, count(DISTINCT block)::DOUBLE AS est_blocks FROM incidents GROUP BY beat
"""

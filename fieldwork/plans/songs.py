"""Song catalogue jobs over raw comma-separated records of 166 fields.

Fields are found by a plain comma split in which quotes mean nothing, as
the catalogue's producers wrote them; a quoted comma therefore shifts the
later fields, and a short record yields NULL fields instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import initial_shard
from fieldwork.operators.stats import field_types, max_by_key
from fieldwork.session import job_folder, materialize
from fieldwork.sources.sinks import write_delimited, write_sorted_shards
from fieldwork.sources.tables import read_table
from fieldwork.sources.text import parse_songs, song_reason, split_quoted


def parsed_songs(lines: DataFrame) -> DataFrame:
    return parse_songs(lines).select("title", "artist", "duration", "year")


def parse_song_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every record as typed title, artist, duration and year (NULL when unparsable)."""
    return parsed_songs(read_table(spark, root, "song_lines"))


def catalogue_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Type, gaps and contradicting values of each of the catalogue's unnamed fields."""
    return field_types(read_table(spark, root, "song_lines"), split_quoted(F.coalesce("line", F.lit(""))))


def songs_between(lines: DataFrame, lo: int = 2000, hi: int = 2010) -> DataFrame:
    """Title, artist and duration of records released in [lo, hi]; map-only, no shuffle."""
    return parse_songs(lines).filter(F.col("year").between(lo, hi)).select("title", "artist", "duration")


def songs_in_years(spark: SparkSession, root: str) -> DataFrame:
    """Songs of 2000-2010, also written as tab-separated lines."""
    result = materialize(songs_between(read_table(spark, root, "song_lines")))
    write_delimited(result, f"{job_folder(spark, 'songs_in_years')}/songs", sep="\t")
    return result


def longest_by_artist(lines: DataFrame) -> DataFrame:
    """Longest duration per artist (never below 0.0) with its alphabetical shard."""
    songs = parse_songs(lines).filter(F.col("_n_fields") >= 3)
    longest = max_by_key(songs, ["artist"], "duration", floor=0.0, name="max_duration")
    return longest.select(initial_shard("artist").alias("shard"), "artist", "max_duration")


def artist_longest_song(spark: SparkSession, root: str) -> DataFrame:
    """Longest song per artist, also written as five shards each sorted by artist."""
    result = materialize(longest_by_artist(read_table(spark, root, "song_lines")))
    write_sorted_shards(result, f"{job_folder(spark, 'artist_longest_song')}/shards", "shard", "artist")
    return result


def song_line_reasons(lines: DataFrame) -> DataFrame:
    songs = parse_songs(lines)
    return songs.groupBy(song_reason(songs).alias("reason")).agg(F.count(F.lit(1)).alias("n_lines"))


def song_line_validation(spark: SparkSession, root: str) -> DataFrame:
    return song_line_reasons(read_table(spark, root, "song_lines"))


_FIELDS_SQL = r"""
f AS (SELECT string_split(line, ',') AS parts FROM song_lines),
g AS (SELECT len(parts) AS n,
        regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS title,
        regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS artist,
        regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS d_text,
        regexp_replace(parts[166], '^\s+|\s+$', '', 'g') AS y_text
      FROM f),
s AS (SELECT n, title, artist, y_text,
        CASE WHEN regexp_full_match(d_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(d_text AS DOUBLE) END AS duration,
        CASE WHEN regexp_full_match(y_text, '[+-]?[0-9]+') THEN TRY_CAST(y_text AS INTEGER) END AS year
      FROM g)
"""

PARSE_SONG_LINES_SQL = f"WITH {_FIELDS_SQL} SELECT title, artist, duration, year FROM s"

SONGS_IN_YEARS_SQL = f"WITH {_FIELDS_SQL} SELECT title, artist, duration FROM s WHERE year BETWEEN 2000 AND 2010"

SONG_LINE_VALIDATION_SQL = f"""
WITH {_FIELDS_SQL}
SELECT CASE WHEN n < 166 THEN 'short_record' WHEN duration IS NULL THEN 'bad_duration'
            WHEN y_text = '0' THEN 'unknown_year' WHEN year IS NULL THEN 'bad_year' ELSE 'ok' END AS reason,
  count(*) AS n_lines
FROM s GROUP BY 1
"""

ARTIST_LONGEST_SONG_SQL = f"""
WITH {_FIELDS_SQL},
a AS (SELECT artist, coalesce(greatest(max(duration), 0.0), 0.0) AS max_duration FROM s WHERE n >= 3 GROUP BY artist)
SELECT CASE WHEN artist = '' THEN 0 WHEN substr(artist, 1, 1) <= 'E' THEN 0 WHEN substr(artist, 1, 1) <= 'J' THEN 1
            WHEN substr(artist, 1, 1) <= 'O' THEN 2 WHEN substr(artist, 1, 1) <= 'T' THEN 3 ELSE 4 END AS shard,
  artist, max_duration
FROM a
"""

"""Hand-computed cases for odd inputs: malformed lines, ties, gaps, NULLs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fieldwork import functions as fx
from fieldwork.operators import relational, stats
from fieldwork.plans import bars, eras, incidents, ngrams, passengers, songs
from fieldwork.sources.tables import (
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    PASSENGER_SCHEMA,
    TRADE_BAR_SCHEMA,
)

BASE_INCIDENT = {
    "id": 1, "case_number": "AA0000001", "date": "01/01/2001 12:00:00 AM", "block": "001XX W MAIN ST",
    "iucr": "0110", "primary_type": "HOMICIDE", "description": "FIRST DEGREE", "location_description": "STREET",
    "arrest": "false", "domestic": "false", "beat": "0111", "district": "001", "ward": 1, "community_area": 1,
    "fbi_code": "01A", "x_coordinate": 1, "y_coordinate": 1, "year": 2001,
    "updated_on": dt.datetime(2020, 1, 1), "latitude": 1.0, "longitude": 1.0,
}


def incident_rows(spark, rows):
    """Incident rows made up for the test; unspecified columns take defaults."""
    data = [tuple({**BASE_INCIDENT, **r}[c] for c in INCIDENT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, INCIDENT_SCHEMA)


def lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_ngram_means_drop_bad_lines_and_count_each_word(spark):
    df = lines(spark, ["Nut 2000 9 2", "menu nun 2000 9 8", "nut 2021 9 5", "nut x 9 5", "bad line"])
    got = ngrams.substring_means(df).collect()
    assert [(r.year, r.needle, r.avg_volumes) for r in got] == [(2000, "nu", 6.0)]


def test_ngram_validation_reasons_sum_to_lines(spark):
    texts = ["a 2000 1 1", "a b 2000 1 1", "a 2000 1 n/a", "a 19o7 1 1", "", " a 2000 1 1", "a 2000 1 1e3  "]
    got = {r.reason: r.n_lines for r in ngrams.line_reasons(lines(spark, texts)).collect()}
    # A leading blank gives an empty first token, so that line has five tokens.
    assert got == {"unigram": 2, "bigram": 2, "bad_volumes": 1, "bad_year": 1, "bad_shape": 1}


def test_population_stddev(spark):
    df = lines(spark, [f"w 2000 1 {v}" for v in (2, 4, 4, 4, 5, 5, 7, 9)])
    row = ngrams.volume_stddev(df).first()
    assert row.n_lines == 8 and math.isclose(row.stddev, 2.0)


def song_line(title, artist, duration, year, width=166):
    fields = [title, "TR0000000000000000", artist, duration] + [""] * (width - 5) + [year]
    return ",".join(fields[:width] if width < 166 else fields)


def test_songs_in_year_range(spark):
    texts = [song_line("a", "x", "1.5", y) for y in ("1999", "2000", "2010", "2011", "year")]
    got = sorted(r.title for r in songs.songs_between(lines(spark, texts)).collect())
    assert got == ["a", "a"]


def test_song_short_record_and_quoted_comma(spark):
    texts = ["t,TR1,art", '"a, b",TR2,art,10,' + "," * 161 + "2005"]
    parsed = songs.parsed_songs(lines(spark, texts)).collect()
    assert parsed[0].duration is None and parsed[0].year is None
    assert parsed[1].title == '"a' and parsed[1].artist == "TR2"


def test_longest_song_floor_and_shards(spark):
    texts = [song_line("t", a, d, "0") for a, d in
             [("neg", "-3"), ("neg", "-1"), ("9x", "1"), ("Echo", "nan"), ("Fox", "2"), ("Oak", "3"),
              ("Tin", "4"), ("Urn", "5"), ("ant", "6"), ("Éa", "7"), ("", "8")]]
    got = {r.artist: (r.shard, r.max_duration) for r in songs.longest_by_artist(lines(spark, texts)).collect()}
    assert got["neg"] == (4, 0.0)
    assert got["Echo"] == (0, 0.0)
    assert {a: s for a, (s, _) in got.items()} == {
        "neg": 4, "9x": 0, "Echo": 0, "Fox": 1, "Oak": 2, "Tin": 3, "Urn": 4, "ant": 4, "Éa": 4, "": 0}


def test_max_by_key_without_floor(spark):
    df = spark.createDataFrame([("a", -3.0), ("a", -1.0), ("a", float("nan"))], "k string, v double")
    assert stats.max_by_key(df, ["k"], "v", floor=None).first()[1] == -1.0
    assert stats.max_by_key(df, ["k"], "v").first()[1] == 0.0


def test_monthly_average_skips_absent_years(spark):
    rows = ([{"date": "01/05/2001 10:00:00 AM", "year": 2001}] * 2 + [{"date": "01/05/2002 10:00:00 AM", "year": 2002}] * 4
            + [{"date": "02/05/2001 10:00:00 AM", "year": 2001}] * 5 + [{"date": None}, {"date": ""}])
    got = {r.month: r.avg_events for r in incidents.monthly_average(incident_rows(spark, rows)).collect()}
    assert got == {"01": 3.0, "02": 5.0}


def test_annualised_count_integer_division(spark):
    rows = [{"beat": "a", "year": 2001}] * 19 + [{"beat": "b", "year": 2002}] * 9
    got = {r.beat: r.per_year for r in eras.era_average_by(incident_rows(spark, rows), "beat").collect()}
    assert got == {"a": 1, "b": 0}


def test_percent_drop_matches_published_figures(spark):
    df = spark.createDataFrame([(2001,)] * 5 + [(2007,)] * 4 + [(2012,)] * 2, "year int")
    got = {r.era: (r.n_start, r.n_end, r.pct_drop) for r in eras.percent_drops(df).collect()}
    assert got["early"] == (5, 4, 20.0)
    assert got["late"] == (2, 0, 100.0)
    row = stats.percent_drop(spark.createDataFrame([(1,)] * 485768 + [(2,)] * 437036, "p int"), "p", 1, 2).first()
    assert round(row.pct_drop, 2) == 10.03


def test_correlation_drops_constant_and_perfect_pairs(spark):
    series = {"a": (1, 2, 3), "b": (2, 4, 6), "c": (3, 2, 1), "d": (5, 5, 5)}
    rows = [{"beat": k, "year": 2015 + i} for k, counts in series.items() for i, n in enumerate(counts) for _ in range(n)]
    df = incident_rows(spark, rows)
    got = {(r.beat1, r.beat2): r.corr for r in eras.beat_correlations(df, years=(2015, 2016, 2017)).collect()}
    assert set(got) == {("c", "a"), ("c", "b")}
    assert all(math.isclose(v, -1.0) for v in got.values())
    blocked = eras.beat_correlations(df, years=(2015, 2016, 2017), blocks=3).collect()
    assert {(r.beat1, r.beat2) for r in blocked} == set(got)


def test_hour_weekday_and_iso_week(spark):
    df = spark.createDataFrame([("01/07/2024 12:05:00 AM",), ("01/06/2024 12:05:00 PM",)], "d string")
    ts = fx.parse_time("d")
    got = df.select(fx.hour_of_day(ts).alias("h"), fx.day_of_week(ts).alias("w")).collect()
    assert [(r.h, r.w) for r in got] == [("00", "0"), ("12", "6")]
    days = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    assert [r[0] for r in days.select(fx.iso_week("d")).collect()] == [53, 1]


def test_unusable_dates_and_daylight_saving_gap(spark):
    df = spark.createDataFrame(
        [("02/31/2017 05:43:00 PM",), ("12/32/2001 04:32:00 PM",), ("   ",), (None,), ("03/11/2007 02:30:00 AM",)], "d string"
    )
    got = [r[0] for r in df.select(fx.parse_time("d")).collect()]
    assert got[:4] == [None, None, None, None]
    assert got[4] == dt.datetime(2007, 3, 11, 2, 30)


def test_quarantine_reasons(spark):
    rows = [{"id": 1, "date": "  "}, {"id": 2, "date": None}, {"id": 3, "date": "02/30/2001 01:00:00 PM"},
            {"id": 3, "date": "02/30/2001 01:00:00 PM"}, {"id": 4}]
    got = {r.id: r.reason for r in incidents.quarantined_incidents(incident_rows(spark, rows)).collect()}
    assert got == {1: "missing_date", 2: "missing_date", 3: "bad_date"}
    typed = incidents.typed_incidents(incident_rows(spark, rows)).collect()
    assert [r.id for r in typed] == [4] and typed[0].arrest is False


def test_code_padding(spark):
    df = spark.createDataFrame([("0110",)], "code string")
    assert relational.filter_in(df, "code", ["110"]).count() == 0
    assert relational.filter_in(df, "code", ["110"], pad=4).count() == 1


def bar_rows(spark, pairs, trade=1):
    data = [(trade, "2010-03-01 10:00:00", b, "long", float(p)) + (0,) * 28 for b, p in pairs]
    return spark.createDataFrame(data, TRADE_BAR_SCHEMA)


def test_previous_group_statistics(spark):
    df = bar_rows(spark, [(0, 1), (1, 2), (10, 4), (11, 7), (31, 9), (121, 5)])
    got = sorted((r.bar_num, r.lag_profit_min, r.lag_profit_max, r.lag_profit_avg, r.lag_profit_sum)
                 for r in bars.features(df).collect())
    assert got == [(1, 2, 4, 3.0, 6), (10, 2, 4, 3.0, 6), (11, 2, 4, 3.0, 6)]


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([("12.7",), ("-12.7",), ("x",)], "s string")
    assert [r[0] for r in df.select(fx.truncate_int("s")).collect()] == [12, -12, None]


def test_mape_ignores_zero_actuals(spark):
    df = spark.createDataFrame([(10.0, 12.0), (-5.0, -4.0), (0.0, 3.0)], "actual double, pred double")
    assert math.isclose(df.agg(F.avg(fx.abs_pct_error("pred", "actual"))).first()[0], 0.2)


def test_missing_profile_falsy(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "v int")
    row = stats.missing_profile(df).first()
    assert (row.n_null, row.n_missing) == (1, 2)


def test_titles_and_recoding(spark):
    df = spark.createDataFrame([("Doe, Mlle. A",), ("Roe, the Countess. of B",), ("Poe, Mr. C",)], "Name string")
    got = [r[0] for r in df.select(fx.recode(fx.extract_title("Name"))).collect()]
    assert got == ["Miss", "Rare Title", "Mr"]


def passenger(pid, sex="male", age=30.0, parch=0, sibsp=0, name="Doe, Mr. A", embarked="S"):
    return (pid, 1, 1, name, sex, age, sibsp, parch, "T1", 1.0, None, embarked)


def test_mother_but_not_parent_when_age_missing(spark):
    df = spark.createDataFrame([passenger(1, "female", None, 1), passenger(2, age=30.0, embarked="")], PASSENGER_SCHEMA)
    got = {r.PassengerId: r for r in passengers.clean_passengers(df).collect()}
    assert (got[1].child, got[1].mother, got[1].parent, got[1].age_filled) == ("Adult", "Mother", "Non-Parent", 30.0)
    assert got[2].embarked == "C"


def test_size_bands(spark):
    df = spark.createDataFrame([(0, 0), (1, 2), (2, 2), (None, 1)], "a int, b int")
    got = [r[0] for r in df.select(fx.size_band(["a", "b"])).collect()]
    assert got == ["single", "medium", "large", "large"]


def test_top_changes_status(spark):
    per_year = spark.createDataFrame(
        [("early", "a", 5), ("early", "b", 4), ("late", "b", 9), ("late", "c", 8)], "era string, beat string, per_year long"
    )
    got = {r.beat: (r.rank_early, r.rank_late, r.status) for r in eras.top_changes(per_year, "beat", k=1).collect()}
    assert got == {"a": (1, None, "left"), "b": (None, 1, "entered")}


@pytest.mark.parametrize("blank", ["012XX W  MAIN ST", " 012XX W MAIN ST ", "012XX W MAIN ST"])
def test_addresses_ignore_blanks(spark, blank):
    df = incident_rows(spark, [{"block": blank, "year": 2018}])
    assert incidents.top_full_addresses(df).first().address == "012XX W MAIN ST"

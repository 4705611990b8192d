"""Damaged files, unnamed fields, pair search and figures that new extracts update, against plain loops."""

import re

import pytest
from pyspark.sql import functions as F

from fieldwork.operators.stats import field_types, pairwise_correlation, strongest_pairs
from fieldwork.plans import addresses, eras, ngrams
from fieldwork.sources.tables import read_damaged_csv, read_table
from fieldwork.sources.text import split_quoted
from fieldwork.streaming import ngrams as live_ngrams
from fieldwork.streaming import stream_lines
from tests.conftest import data_dir, rows_of

SMALL = data_dir("sf0.001")


def test_damaged_records_are_kept_with_their_reason(spark, tmp_path):
    # Made-up records; three are damaged on purpose.
    good = ['"1","a, ""b""\nc","2.5"', '2,\\N,\\N', '3,"",1e3']
    bad = {'4,x': "short_record", 'x5,y,1.0': "bad_value", '6,"p,q",1.0,x': "long_record"}
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("id,name,size\n" + "\n".join([good[0], *bad]) + "\n")
    (folder / "b.csv").write_text("id,name,size\n" + "\n".join(good[1:]) + "\n")
    schema = spark.createDataFrame([], "id long, name string, size double").schema
    rows = read_damaged_csv(spark, str(folder), schema)
    kept = sorted((r["id"], r["name"], r["size"]) for r in rows.where("reason is null").collect())
    assert kept[0] == (1, 'a, "b"\nc', 2.5) and kept[2] == (3, "", 1000.0)
    assert kept[1] == (2, None, None)
    damaged = rows.where("reason is not null").collect()
    assert {r["raw_record"]: r["reason"] for r in damaged} == bad
    assert all(r["id"] is None and r["name"] is None and r["size"] is None for r in damaged)
    # The reason does not depend on the columns that a query uses.
    assert rows.select("reason").where("reason is not null").count() == 3


LINES = ['a,"b,c", 1 ,0110', "", ' "x" ,,-5,1e-05', '"",nan,1234567890123456789,7,8', 'odd " quote,2,3', '"',  ',,"2.50"']


def test_field_types_match_a_plain_loop(spark):
    columns = {}
    for line in LINES:
        for i, field in enumerate(re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)):
            field = field.strip(" ")
            columns.setdefault(i, []).append(field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field)
    expected = set()
    for i, found in columns.items():
        found = [v for v in found if v]
        text = [v for v in found if not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", v)]
        whole = all(re.fullmatch(r"-?(0|[1-9][0-9]{0,17})", v) for v in found)
        kind = None if not found else "string" if text else "bigint" if whole else "double"
        expected.add((i, kind, len(found), len(LINES) - len(found), len(text), min(text, default=None)))
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    assert set(map(tuple, field_types(lines, split_quoted(F.col("line"))).collect())) == expected
    assert field_types(lines.limit(0), split_quoted(F.col("line"))).count() == 0


@pytest.mark.parametrize("k", [1, 7, 60, 10_000])
def test_strongest_pairs_head_all_pairs(spark, k):
    counts = [(f"b{b:02}", y) for b in range(24) for y in range(4) for _ in range((b * b * (y + 3) + 7 * y * b) % 11)]
    rows = spark.createDataFrame(counts, "beat string, year int")
    everything = pairwise_correlation(rows, "beat", "year", range(4)).collect()
    found = strongest_pairs(rows, "beat", "year", range(4), k).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, min(k, len(everything)) + 1))
    assert [r["corr"] for r in found] == pytest.approx([r["corr"] for r in everything[:k]], abs=1e-12)
    assert {(r["beat1"], r["beat2"]) for r in found} <= {(r["beat1"], r["beat2"]) for r in everything}


def test_top_correlated_beats_match_sql(spark, duck):
    assert rows_of(eras.top_correlated_beats(spark, SMALL).toPandas()) == rows_of(duck(SMALL).sql(eras.TOP_CORRELATED_BEATS_SQL).df())


def test_ngram_files_that_arrive_later_update_the_figures_once(spark, tmp_path):
    lines = [r["line"] for r in read_table(spark, SMALL, "ngram_lines").where("line not like '%\n%'").collect()]
    arriving, kept = tmp_path / "arriving", str(tmp_path / "kept")
    arriving.mkdir()
    run = lambda: {(r["year"], r["needle"]): tuple(r)[2:] for r in live_ngrams.run_ngram_statistics(spark, stream_lines(spark, str(arriving), 1), kept).collect()}
    seen = []
    for name, part in (("a", lines[::2]), ("b", lines[1::2]), ("c", lines[::2])):
        (arriving / f"{name}.txt").write_text("\n".join(part) + "\n")
        seen += part
        found = run()
        hits = ngrams.needle_hits(spark.createDataFrame([(x,) for x in seen], "line string"))
        figures = hits.groupBy("year", "needle").agg(F.count("volumes"), F.avg("volumes"), F.stddev_pop("volumes")).collect()
        assert found.keys() == {(r[0], r[1]) for r in figures}
        for r in figures:
            assert found[r[0], r[1]] == pytest.approx(tuple(r)[2:], rel=1e-9, abs=1e-6)
    assert run() == found


def test_address_sketches_add_an_extract(spark, tmp_path):
    rows = [(y, f"{n:05}XX  N STREET{' ' * (n % 2)}") for y in (2001, 2002, 2003) for n in range(1000 * (y - 2001), 1000 * (y - 2001) + 3000)]
    known = spark.createDataFrame(rows, "year int, block string")
    folder = str(tmp_path / "sketches")
    addresses.add_extract(known.where("year < 2003"), folder)
    first = {r["year"]: r for r in addresses.addresses_by_year(addresses.add_extract(known.where("year >= 2002"), folder)).collect()}
    for year, new in ((2001, 3000), (2002, 1000), (2003, 1000)):
        assert first[year]["est_addresses"] == pytest.approx(3000, rel=0.05)
        assert first[year]["est_new"] == pytest.approx(new, abs=0.05 * 1000 * (year - 1998))

"""Generic operators on small made-up frames."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators import relational, stats
from fieldwork.sources import sinks, text
from fieldwork.sources.tables import read_lines


def test_group_stats_joined_back_and_null_keys_drop(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5), (None, 7)], "k string, v int")
    got = sorted((r.k, r.v, r.min, r.max, r.avg, r.sum) for r in relational.attach_group_stats(df, ["k"], "v").collect())
    assert got == [("a", 1, 1, 3, 2.0, 4), ("a", 3, 1, 3, 2.0, 4), ("b", 5, 5, 5, 5.0, 5)]


def test_unordered_pairs_both_strategies(spark):
    df = spark.createDataFrame([(k,) for k in "abcdefg"], "key string")
    expected = {(x, y) for x in "abcdefg" for y in "abcdefg" if x > y}
    for blocks in (None, 3):
        got = {(r.key1, r.key2) for r in relational.unordered_pairs(df, "key", blocks=blocks).collect()}
        assert got == expected


def test_pairwise_correlation_generic(spark):
    rows = [("x", p) for p, n in zip((1, 2, 3, 4), (1, 3, 2, 5)) for _ in range(n)]
    rows += [("y", p) for p, n in zip((1, 2, 3, 4), (2, 6, 4, 10)) for _ in range(n)]
    rows += [("z", p) for p, n in zip((1, 2, 3, 4), (5, 1, 4, 2)) for _ in range(n)]
    df = spark.createDataFrame(rows, "k string, p int")
    got = {(r.k1, r.k2): r.corr for r in stats.pairwise_correlation(df, "k", "p", [1, 2, 3, 4]).collect()}
    assert set(got) == {("z", "x"), ("z", "y")}
    xs, zs = [1, 3, 2, 5], [5, 1, 4, 2]
    mx, mz = sum(xs) / 4, sum(zs) / 4
    r = sum((a - mx) * (b - mz) for a, b in zip(xs, zs)) / math.sqrt(
        sum((a - mx) ** 2 for a in xs) * sum((b - mz) ** 2 for b in zs))
    assert math.isclose(got[("z", "x")], r)


def test_counts_means_and_ranges(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "k string, v double")
    assert {r.k: r.n for r in stats.count_by(df, ["k"]).collect()} == {"a": 2, "b": 1}
    assert {r.k: r.avg_v for r in stats.mean_by(df, ["k"], "v").collect()} == {"a": 2.0, "b": None}
    row = stats.count_where(df, {"big": F.col("v") > 2, "missing": F.col("v").isNull()}).first()
    assert (row.n_rows, row.big, row.missing) == (3, 1, 1)
    assert tuple(stats.value_range(df, "v").first()) == (1.0, 3.0)
    assert stats.distinct_count(df, "v").first()[0] == 3
    assert stats.distinct_rows(df, ["k"]).count() == 2


def test_append_summary_rows(spark):
    df = spark.createDataFrame([("f1", 1.0), ("f2", 3.0)], "label string, mape double")
    got = {r.label: r.mape for r in relational.append_summary(df, "label", "mape").collect()}
    assert got == {"f1": 1.0, "f2": 3.0, "Max MAPE:": 3.0, "Min MAPE:": 1.0, "Average MAPE:": 2.0}


def test_cast_columns_truncates(spark):
    df = spark.createDataFrame([("12.7", "x")], "a string, b string")
    row = relational.cast_columns(df, {"a": "int", "b": "double"}).first()
    assert (row.a, row.b) == (12, None)


def test_quoted_csv_lines(spark):
    df = spark.createDataFrame([("ID,Block",), ('1,"001XX W, MAIN"',)], "line string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("block", T.StringType())])
    got = text.parse_quoted_csv(df, schema).collect()
    assert [(r.id, r.block) for r in got] == [(1, "001XX W, MAIN")]


def test_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    sinks.write_delimited(df, str(tmp_path / "tsv"))
    back = sorted(r.line for r in read_lines(spark, str(tmp_path / "tsv")).collect())
    assert back == ["a\t1", "b\t"]
    sinks.write_tuples(df, str(tmp_path / "tuples"))
    assert sorted(r.line for r in read_lines(spark, str(tmp_path / "tuples")).collect()) == ["(a,1)", "(b,)"]
    sinks.write_sorted_shards(df.withColumn("s", F.lit(0)), str(tmp_path / "shards"), "s", "k")
    assert spark.read.option("header", True).csv(str(tmp_path / "shards")).count() == 2

"""Laws the jobs must keep on the real tables: partitions of the input,
order independence and idempotence."""

import os

from pyspark.sql import functions as F

from fieldwork.plans import incidents, songs
from fieldwork.sources.sinks import write_sorted_shards
from fieldwork.sources.tables import read_table
from tests.conftest import data_dir, rows_of


def test_every_distinct_row_is_loaded_or_quarantined_once(spark):
    raw = read_table(spark, data_dir("sf0.01"), "incidents")
    typed = incidents.typed_incidents(raw).select("id")
    bad = incidents.quarantined_incidents(raw).select("id")
    assert typed.join(bad, "id").count() == 0
    assert typed.count() + bad.count() == raw.dropDuplicates().count()


def test_merge_ignores_row_order_and_reapplying_changes_nothing(spark):
    root = data_dir("sf0.01")
    base, updates = read_table(spark, root, "incidents"), read_table(spark, root, "incident_updates")
    once = incidents.merge_updates(base, updates)
    shuffled = incidents.merge_updates(base.repartition(7, "case_number"), updates.orderBy(F.rand(3)))
    twice = incidents.merge_updates(once, updates)
    expected = rows_of(once.toPandas())
    assert rows_of(shuffled.toPandas()) == expected
    assert rows_of(twice.toPandas()) == expected
    assert once.select("id").distinct().count() == once.count()


def test_shards_are_five_sorted_outputs(spark, tmp_path):
    result = songs.longest_by_artist(read_table(spark, data_dir("sf0.01"), "song_lines"))
    out = str(tmp_path / "shards")
    write_sorted_shards(result, out, "shard", "artist")
    folders = sorted(d for d in os.listdir(out) if d.startswith("shard="))
    assert folders == [f"shard={i}" for i in range(5)]
    total = 0
    for d in folders:
        parts = sorted(f for f in os.listdir(os.path.join(out, d)) if f.startswith("part-"))
        artists = []
        for p in parts:
            artists += [r.artist for r in spark.read.option("header", True).csv(os.path.join(out, d, p)).collect()]
        artists = ["" if a is None else a for a in artists]
        assert artists == sorted(artists, key=lambda a: a.encode("utf-8"))
        total += len(artists)
    assert total == result.count()

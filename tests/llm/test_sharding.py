"""Shards of the k-d tree: near-equal bytes, gapless slots, every row once."""

import random
import zlib
from collections import Counter

from fieldwork.llm.sharding import kd_tree_shards
from tests.llm.frames import documents


def test_shards_are_even_and_slots_gapless(spark):
    pick = random.Random(5)
    texts = [None, "", "é"] + ["x" * pick.choice([1, 5, 50, 400]) for _ in range(5000)]
    rows = kd_tree_shards(documents(spark, texts), shards=8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    size = Counter()
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        size[r["shard"]] += r["size"]
    assert set(size) == set(range(8))
    assert max(size.values()) - min(size.values()) <= 3 * 401
    for s in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_target_bytes_ties_and_few_rows(spark):
    same = documents(spark, ["abc"] * 100, ids=[7] * 50 + [None] * 50)
    rows = kd_tree_shards(same, target_bytes=100).collect()
    assert len(rows) == 100 and {r["shard"] for r in rows} <= set(range(4))
    assert kd_tree_shards(same.limit(0), shards=8).count() == 0
    assert kd_tree_shards(same.limit(2), shards=8).count() == 2

"""Near-duplicate groups against all pairs."""

import random
import re

import numpy as np
import xxhash

from fieldwork.llm import simhash
from fieldwork.llm.components import connected_components
from tests.llm.frames import documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_groups_match_all_pairs(spark):
    pick = random.Random(4)
    base = [[pick.choice("abcdefghijk") * pick.randint(1, 4) for _ in range(120)] for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "one two", "É x", "é x"]
    for words in base:
        for _ in range(8):
            words = [*words]
            words[pick.randrange(120)] = "changed"
            texts.append(" ".join(words))
    values = [plain_fingerprint(t) for t in texts]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert found == {i: (f"{v:016x}", g) for i, (v, g) in enumerate(zip(values, plain_groups(values), strict=True))}


def test_trees_lose_no_link():
    pick = np.random.default_rng(7)
    full = pick.integers(0, 2**63, 4000).astype(np.uint64)
    near = full[:1500].copy()
    for _ in range(3):
        near ^= np.uint64(1) << pick.integers(0, 64, len(near)).astype(np.uint64)
    full = np.unique(np.concatenate([full, near]))
    met = set()
    for keys in simhash.halves(full):
        nodes = simhash.vantage_tree(keys, 16, 1)
        rows, parts = simhash.parts_of(keys, nodes, 1)
        assert len(set(parts.tolist())) > 8
        for p in set(parts.tolist()):
            at = rows[parts == p]
            label = simhash.linked(full[at], keys[at], 3, 1)
            met |= {(at[i], at[j]) for i, j in enumerate(label.tolist()) if i != j}
    places = {int(v): i for i, v in enumerate(full)}
    group = np.arange(len(full))
    for _ in range(20):
        for a, b in met:
            group[a] = group[b] = min(group[a], group[b])
    for i, v in enumerate(full.tolist()[:300]):
        for j in np.flatnonzero(np.bitwise_count(full ^ np.uint64(v)) <= 3):
            assert group[i] == group[places[int(full[j])]]


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, ["a b c d"] * 3 + ["completely other words here"], ids=[None, 5, 5, None])
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r["component_id"] or -1) for r in rows) == [-1, 5, 5, 5]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0

"""Near-duplicate documents by SimHash fingerprints, searched through vantage-point trees.

Of two fingerprints at most three bits apart, one half differs in at most one bit. So each half has a
tree of its own, in which a fingerprint only meets those whose distance to the vantage point is at
most one off. The small radius keeps the overlap of the parts small; full fingerprints decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import LAST_ID, ROW_KEY, row_key, stored, table, text_of
from fieldwork.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
SAMPLE = 32_768
PART = 8_192
MAX_PARTS = 1_024
BLOCK = 262_144
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Majority of the bits of all shingle hashes; zero for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 65536):
        ones += np.unpackbits(hashes[k : k + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The row key and ``fingerprint`` (the bits as a signed long) of every row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t, shingle) for t in batch["text"]), np.uint64, len(batch))
            yield batch[ROW_KEY].assign(fingerprint=bits.view(np.int64))

    return docs.select(*row_key(docs), text_of(docs).alias("text")).mapInPandas(hashed, "__doc long, __tag long, fingerprint long")


def halves(full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (full & np.uint64(0xFFFFFFFF)).astype(np.uint32), (full >> np.uint64(32)).astype(np.uint32)


def ball(keys: np.ndarray, radius: int, pick: np.random.Generator) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """A vantage point and distance that part ``keys`` well: with the rows inside, and those outside or near the border."""
    best = None
    for point in keys[pick.integers(0, len(keys), 8)]:
        distance = np.bitwise_count(keys ^ point)
        cut = int(np.median(distance))
        for c in (cut - 1, cut):
            inside = int((distance <= c).sum())
            outside = int((distance > c - radius).sum())
            if best is None or inside**2 + outside**2 < best[0]:
                best = (inside**2 + outside**2, int(point), c)
    if best is None or best[0] > 0.9 * len(keys) ** 2:
        return None
    distance = np.bitwise_count(keys ^ keys.dtype.type(best[1]))
    return best[1], best[2], np.flatnonzero(distance <= best[2]), np.flatnonzero(distance > best[2] - radius)


def vantage_tree(keys: np.ndarray, parts: int, radius: int) -> list[tuple[int, int, int, int]]:
    """Nodes (vantage point, distance, inner child, outer child); a child below zero is the part ``-1 - child``."""
    nodes: list = []
    pick, count = np.random.default_rng(1), 0
    waiting = [(keys, None, 0)]
    while waiting:
        waiting.sort(key=lambda x: len(x[0]))
        keys, parent, side = waiting.pop()
        cut = ball(keys, radius, pick) if len(keys) > 32 and count + len(waiting) + 1 < parts else None
        if cut is None:
            child = -1 - count
            count += 1
        else:
            child = len(nodes)
            nodes.append([cut[0], cut[1], None, None])
            waiting += [(keys[cut[2]], child, 2), (keys[cut[3]], child, 3)]
        if parent is not None:
            nodes[parent][side] = child
    return [tuple(x) for x in nodes]


def parts_of(keys: np.ndarray, nodes: list[tuple[int, int, int, int]], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``keys`` and the parts they belong to; those near a border belong to the parts on both sides."""
    rows, parts = [], []
    waiting = [(np.arange(len(keys)), 0 if nodes else -1)]
    while waiting:
        at, node = waiting.pop()
        if node < 0:
            rows.append(at)
            parts.append(np.full(len(at), -1 - node))
        elif len(at):
            point, cut, inner, outer = nodes[node]
            distance = np.bitwise_count(keys[at] ^ keys.dtype.type(point))
            waiting += [(at[distance <= cut], inner), (at[distance > cut - radius], outer)]
    return np.concatenate(rows), np.concatenate(parts)


def linked(full: np.ndarray, keys: np.ndarray, bits: int, radius: int) -> np.ndarray:
    """For each fingerprint of one part, the smallest place that it is linked with through others of the part."""
    pick, label = np.random.default_rng(2), np.arange(len(full))
    links: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = [(np.arange(len(full)), keys, radius)]
    while waiting:
        at, own, reach = waiting.pop()
        cut = ball(own, reach, pick) if len(at) > 256 else None
        if cut is not None:
            waiting += [(at[cut[2]], own[cut[2]], reach), (at[cut[3]], own[cut[3]], reach)]
        elif len(at) > 256 and reach < bits:
            waiting.append((at, full[at], bits))  # alike in this half: the whole fingerprint may part them
        elif len(at) > 1:
            links.append(_stars(full[at], at, bits))
    if links:
        a, b = (np.concatenate(x) for x in zip(*links, strict=True))
        while len(a):
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == before).all():
                break
    return label


def _stars(full: np.ndarray, at: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected; whoever has been reached is not compared again."""
    left, a, b = np.arange(len(full)), [], []
    while len(left) > 1:
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.bitwise_count(full[left] ^ full[frontier[0]]) <= bits
            reached, left = left[near], left[~near]
            a.append(at[reached])
            b.append(np.full(len(reached), at[frontier[0]]))
            frontier = np.concatenate([frontier[1:], reached])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def grouped_rows(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """The row key and ``fingerprint`` of every row, with ``first``, the smallest row key of its group."""
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(F.struct(*ROW_KEY)).alias("first")), "distinct_fingerprints")
    radius = bits // 2
    total = distinct.count()
    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    parts = min(MAX_PARTS, math.ceil(total / PART))
    trees = [vantage_tree(k, parts, radius) for k in halves(sample.view(np.uint64))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for half, (keys, nodes) in enumerate(zip(halves(values.view(np.uint64)), trees, strict=True)):
                at, part = parts_of(keys, nodes, radius)
                yield pd.DataFrame({"half": half, "part": part, "fingerprint": values[at]})

    def link(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        full = np.unique(part["fingerprint"].to_numpy(np.int64)).view(np.uint64)
        label = linked(full, halves(full)[key[0]], bits, radius)
        other = np.flatnonzero(label != np.arange(len(full)))
        return pd.DataFrame({"a": full[other].view(np.int64), "b": full[label[other]].view(np.int64)})

    dealt = stored(distinct.select("fingerprint").mapInPandas(deal, "half int, part int, fingerprint long"), "fingerprint_parts")
    # A part that one task should not hold is cut into blocks, and every two blocks meet in a task.
    sizes = dealt.groupBy("half", "part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = dealt.join(F.broadcast(sizes), ["half", "part"]).select(
        "half", "part", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    links = met.groupBy("half", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).applyInPandas(link, "a long, b long")
    roots = connected_components(links)
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("first"))
    named = stored(grouped.select("fingerprint", "root").join(names, "root").select("fingerprint", "first"), "named_fingerprints")
    return rows.join(named, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    of the group, for every row. Texts of fewer words than a shingle are one shingle; null and empty
    texts have fingerprint zero. Rows without an id never name a group unless it has no other.
    """
    known = lambda doc: F.when(doc < LAST_ID, doc)
    return grouped_rows(docs, shingle, bits).select(
        known(F.col("__doc")).alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), known(F.col("first.__doc")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group: that with the smallest id; a row without an id only where no other has one."""
    kept = F.struct(*ROW_KEY) == F.col("first")
    spare = grouped_rows(docs).groupBy(*ROW_KEY).agg(F.first(kept).alias("kept"), F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1")
    spare = stored(spare, "spare_rows")
    keyed = docs.withColumns(dict(zip(ROW_KEY, row_key(docs), strict=True)))
    out, repeated = keyed.join(spare, ROW_KEY, "left_anti"), spare.where("kept")
    if not repeated.isEmpty():
        out = out.unionByName(keyed.join(repeated, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY))
    return out.select(*docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, root, "documents"))

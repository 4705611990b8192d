"""Token sequences of fixed capacity, filled by the sum-of-squares rule.

Documents are tokenised once. Shards of a bounded number of documents are packed independently, so
the work spreads over the cluster and no task holds more than one shard.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import table, text_of

CAPACITY = 1024
END = 2
DOCS_PER_SHARD = 8192
# How the vocabulary splits texts into words, written without backtracking.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, shard int, ids binary"


def byte_level_encoder(path: str):
    """The byte-level BPE of a tokenizers JSON file, as an encoder that gives the same ids several times faster."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def sum_of_squares_packing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: it goes where the sum of the squared counts of open bins per gap gets smallest."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # of open bins by gap; full and untouched ones count nothing
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i, size in enumerate(sizes.tolist()):
        # Moving a bin from gap g to g - size changes the sum by 2 (counts[g - size] - counts[g]) + 2.
        change = 2 * (counts[: capacity + 1 - size] - counts[size:]) + 2
        change[0] -= 1 + 2 * counts[0]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        new = 2 * counts[capacity - size] + 1 if size < capacity else 0
        best = int(change.argmin())
        if change[best] <= new:
            gap = best + size
            at = open_[gap].pop()
            counts[gap] -= 1
        else:
            gap, at, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = at, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_[gap - size].append(at)
    return bins, offsets


def pack_tightly(sizes: np.ndarray, capacity: int, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Pack from the largest item down; then empty the bins that have room left and pack their items again.

    Each round takes the items in another order, and counts only if it needs fewer bins.
    """
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.empty_like(sizes), np.empty_like(sizes)
    bins[order], offsets[order] = sum_of_squares_packing(sizes[order], capacity)
    pick = np.random.default_rng(0)
    for _ in range(rounds):
        loose = np.flatnonzero(np.bincount(bins, weights=sizes)[bins] < capacity)
        order = loose[np.argsort(-sizes[loose] + pick.integers(0, capacity // 16 + 1, len(loose)), kind="stable")]
        again, places = sum_of_squares_packing(sizes[order], capacity)
        old = np.unique(bins[loose])
        if len(order) and again.max() + 1 < len(old):
            bins[order], offsets[order] = old[again], places
            bins = np.unique(bins, return_inverse=True)[1]
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a byte-level BPE file that every executor can read. A document is its ids and
    ``end``; null and empty texts are ``end`` alone. Only documents longer than a sequence are cut,
    from the back, so that their first piece may be shorter. Returns a row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as unsigned little-endian 32-bit
    numbers), ``sequence_id``, ``offset`` and, if asked for, ``ids`` as such bytes. Repeated rows are
    packed once each; an empty table gives an empty result.
    """

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            out = []
            for doc, shard, text in zip(batch["doc_id"], batch["shard"], batch["text"], strict=True):
                ids = np.array([*encoder.encode(text, allowed_special="all"), end], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    raw = ids[a:b].tobytes()
                    out.append((doc, k, a, b - a, zlib.crc32(raw), shard, raw if with_ids else None))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece", "ids_crc32"])
        bins, pieces["offset"] = pack_tightly(pieces["length"].to_numpy(), capacity)
        return pieces.assign(sequence_id=bins + (int(key[0]) << 32)).drop(columns=["shard"] if with_ids else ["shard", "ids"])

    shards = max(1, math.ceil(docs.count() / DOCS_PER_SHARD))
    text = text_of(docs)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.pmod(F.xxhash64("doc_id", F.length(text)), F.lit(shards)).cast("int").alias("shard"), text.alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids + ", offset long, sequence_id long"
    packed = rows.mapInPandas(tokenise, PIECES).groupBy("shard").applyInPandas(pack, schema)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

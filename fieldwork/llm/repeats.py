"""Removal of every byte that lies in a string of fixed length which also starts earlier in the corpus.

The suffixes of all texts are put into buckets and the buckets refined until they tell strings of the
full length apart. A bucket identifier of 2q bytes comes from the identifiers of q bytes at a place
and q bytes later, so each refinement reuses the one before. Identifiers are hashes of content: every
task refines its own suffixes, and equal strings get equal identifiers everywhere.

Not every suffix is sent around. Of the grams in a string the one with the smallest identifier is its
anchor, so equal strings have equal anchors at equal places; only anchors whose gram occurs again
are refined further. An anchor stands for a run of strings. Runs that are alike in all their bytes are
settled together; of the others, those that share their common core are cut into shorter runs, and
these into single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import LAST_ID, free_shuffles, keyed_texts, stored, stored_by, table

LENGTH = 100
GRAM = 32
FILTER_BITS = 27
CHUNK = 1 << 17
START = np.random.default_rng(11).integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 8
FIELD = 12  # bits for a number of strings, or a distance from an anchor
RUNS = "core long, context long, doc long, tag long, start int, windows int, at int"


def refine(near: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers from those of a place and of a later offset."""
    out = near * FACTOR
    out += later
    out ^= out >> np.uint64(32)
    return out


def buckets(raw: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the strings of ``gram`` and of ``length`` bytes (a power of two, and more) at every place."""
    ids, q = START[raw], 1
    while q < gram:
        ids = refine(ids[:-q], ids[q:])
        q *= 2
    grams = ids
    if length == gram:
        return grams, grams
    while 2 * q <= length:
        ids = refine(ids[:-q], ids[q:])
        q *= 2
    return grams, ids if q == length else refine(ids[: len(raw) - length + 1], ids[length - q :])


def anchors(texts: list[bytes], length: int = LENGTH, gram: int = GRAM, contexts: bool = True) -> dict[str, np.ndarray]:
    """The anchors of all strings of ``length`` bytes in ``texts``.

    For each: the identifiers of its gram (``core``) and of all bytes that its strings can cover
    (``context``), its ``text`` and place there (``at``), the first of its strings (``start``) and their
    number (``windows``). Equal contexts mean equal strings; without ``contexts`` only the grams are returned.
    """
    sizes = np.array([len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    grams, full = buckets(raw, length if contexts else gram, gram)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, q = length - gram + 1, 1
    while 2 * q <= span:
        low = np.minimum(low[:-q], low[q:])
        q *= 2
    if q < span:
        low = np.minimum(low[: len(low) - span + q], low[span - q :])
    starts = np.flatnonzero(np.arange(len(low)) + length <= ends[owner[: len(low)]])
    at = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    at, starts = at[first], starts[first]
    if not contexts:
        return {"core": grams[at].view(np.int64)}
    text = owner[at]
    begin, end = ends[text] - sizes[text], ends[text]
    left, right = np.maximum(begin, at - span + 1), np.minimum(end, at + length)
    shape = ((at - left) * (2 * length) + right - at).astype(np.uint64)
    context = refine(refine(full[left], full[right - length]), shape)
    return {"core": grams[at].view(np.int64), "context": context.view(np.int64), "text": text, "start": starts - begin, "windows": count, "at": at - begin}


def _chunks(texts: list[bytes], length: int) -> Iterator[list[int]]:
    """Places of texts that are long enough, in groups small enough for the processor's cache."""
    group, size = [], 0
    for i, t in enumerate(texts):
        if len(t) >= length:
            group.append(i)
            size += len(t)
            if size >= CHUNK:
                yield group
                group, size = [], 0
    if group:
        yield group


def _encoded(batch: pd.DataFrame) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in batch["text"]]


def first_of_each(found: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Rows whose core and context are new to their text, and merged (text, start, windows) of all others."""
    key = refine(refine(found["core"].view(np.uint64), found["context"].view(np.uint64)), found["text"].astype(np.uint64))
    first = np.unique(key, return_index=True)[1]  # runs are in order of their starts
    later = np.ones(len(key), bool)
    later[first] = False
    first, later = np.flatnonzero(~later), np.flatnonzero(later)
    spans: list[tuple[int, int, int]] = []
    for text, start, windows in sorted(zip(*(found[n][later].tolist() for n in ("text", "start", "windows")), strict=True)):
        if spans and spans[-1][0] == text and start <= spans[-1][1] + spans[-1][2] - 1 + length:
            spans[-1] = (text, spans[-1][1], max(spans[-1][2], start + windows - spans[-1][1]))
        else:
            spans.append((text, start, windows))
    return first, spans


def _rows(found: dict[str, np.ndarray], doc: np.ndarray, tag: np.ndarray, length: int) -> pd.DataFrame:
    """Runs as rows; those that repeat a run of their own text have no core, as they are settled."""
    first, spans = first_of_each(found, length)
    new = pd.DataFrame({k: v[first] for k, v in found.items()})
    old = pd.DataFrame(spans, columns=["text", "start", "windows"]).assign(at=0)
    out = pd.concat([new.astype({"core": "Int64", "context": "Int64"}), old]) if len(old) else new
    own = out["text"].to_numpy(np.int64)
    return out.assign(doc=doc[own], tag=tag[own])[[c.split()[0] for c in RUNS.split(", ")]]


def blocks(texts: list[bytes], runs: list[np.ndarray], length: int, size: int) -> dict[str, np.ndarray]:
    """Cut the runs of strings of each text into blocks of ``size``, at fixed distances from their anchors.

    A run is packed as in ``settle``. Equal strings lie in equal blocks; at the ends of a text a block may
    have fewer strings.
    """
    half, full = buckets(np.frombuffer(b"".join(texts), np.uint8), length, 64)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    packed, text = np.concatenate(runs), np.repeat(np.arange(len(texts)), [len(x) for x in runs])
    start = (packed >> 2 * FIELD) + begins[text]
    windows, at = packed >> FIELD & (1 << FIELD) - 1, start + (packed & (1 << FIELD) - 1)
    each = np.repeat(np.arange(len(start)), windows)
    place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
    low = at[each] - (at[each] - place) // size * size - size + 1
    low, new = np.unique(low, return_index=True)  # runs side by side may ask for the same block
    each = each[new]
    high, text = low + size - 1, text[each]
    first, last = np.maximum(low, begins[text]), np.minimum(high, begins[text] + sizes[text] - length)
    core = refine(half[high], half[low + length - 64])  # all strings of the block share these bytes
    context = refine(refine(full[first], full[last]), ((first - low) * size + high - last).astype(np.uint64))
    return {"core": core.view(np.int64), "context": context.view(np.int64), "text": text, "start": first - begins[text], "windows": last - first + 1, "at": at[each] - begins[text]}


def settle(runs: DataFrame, unique: bool, length: int, single: bool = False) -> tuple[DataFrame, DataFrame]:
    """Spans of runs that an earlier document has as well, and the runs that have to be cut further.

    Those are the first of their kind whose core also occurs in other surroundings; ``run`` packs their
    start, number of strings and distance from the anchor. Runs of a ``single`` string can't be cut, so
    their cores are not compared.
    """
    doc = F.col("doc") if unique else F.struct("doc", "tag")
    new = runs.where("core is not null")
    kinds = stored(new.groupBy("core", "context").agg(F.min(doc).alias("first"), F.count(F.lit(1)).alias("n")), "kinds_of_runs")
    if single:
        told = kinds.where("n > 1").select("core", "context", "first", F.lit(False).alias("open"))
    else:
        several = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        told = kinds.join(several, "core", "left").where("n > 1 or kinds > 1").select("core", "context", "first", F.col("kinds").isNotNull().alias("open"))
    marked = stored(new.join(told, ["core", "context"]).select("doc", "tag", "start", "windows", "at", "open", (doc != F.col("first")).alias("later")), "marked_runs")
    span = ("doc", "tag", "start", (F.col("start") + F.col("windows") - 1 + length).alias("stop"))
    spans = runs.where("core is null").select(*span).union(marked.where("later").select(*span))
    run = F.shiftleft(F.col("start").cast("long"), 2 * FIELD) + F.shiftleft("windows", FIELD) + F.col("at") - F.col("start")
    return spans, marked.where("open and not later").select("doc", "tag", run.alias("run"))


def repeated_spans(rows: DataFrame, unique: bool, length: int = LENGTH) -> DataFrame:
    """Spans of ``rows`` (``doc``, ``tag``, ``text``) covered by strings that also start earlier, as ``doc``, ``tag``, ``start``, ``stop``."""
    spark, top = rows.sparkSession, np.uint64(64 - FILTER_BITS)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _encoded(batch)
            for group in _chunks(texts, length):
                gram, times = np.unique(anchors([texts[i] for i in group], length, contexts=False)["core"], return_counts=True)
                yield pd.DataFrame({"gram": gram, "times": times})

    # A filter of fixed size marks the grams that occur again. It may let others pass, which the exact steps below drop.
    again = rows.select("text").mapInPandas(grams, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("n")).where("n > 1")
    place = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int))")
    words = again.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast(known)
    free_shuffles(spark)

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            texts, doc, tag = _encoded(batch), batch["doc"].to_numpy(), batch["tag"].to_numpy()
            for group in _chunks(texts, length):
                found = anchors([texts[i] for i in group], length)
                place = found["core"].view(np.uint64) >> top
                met = (known[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                found = {k: v[met] for k, v in found.items()}
                yield _rows(found | {"text": np.array(group)[found["text"]]}, doc, tag, length)

    def cut(size: int):
        def cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, doc, tag = _encoded(batch), batch["doc"].to_numpy(), batch["tag"].to_numpy()
                for group in _chunks(texts, length):
                    found = blocks([texts[i] for i in group], [batch["runs"].iloc[i] for i in group], length, size)
                    yield _rows(found | {"text": np.array(group)[found["text"]]}, doc, tag, length)

        return cut_runs

    runs = stored(rows.select("doc", "tag", "text").mapInPandas(repeated, RUNS), "repeated_anchors")
    spans, open_ = settle(runs, unique, length)
    for size in (BLOCK, 1):
        free_shuffles(spark)
        lists = open_.groupBy("doc", "tag").agg(F.collect_list("run").alias("runs"))
        runs = stored(rows.join(lists, ["doc", "tag"]).select("doc", "tag", "text", "runs").mapInPandas(cut(size), RUNS), "shorter_runs")
        free_shuffles(spark)
        more, open_ = settle(runs, unique, length, single=size == 1)
        spans = spans.union(more)
    free_shuffles(spark)
    return spans


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from every text the bytes of strings of ``length`` bytes that also start earlier.

    Earlier is a smaller ``doc_id``, or a smaller place in the same text; a missing id comes last.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes
    that remain, for every row. Null texts count as empty; shorter texts stay whole. Rows that share an
    id are ordered by a hash of the text, and equal rows are one document.
    """
    rows, unique = keyed_texts(docs)
    if unique:  # else one key may have many rows, which a join can split only while it shuffles them
        rows = stored_by(rows, ["doc", "tag"], "texts_by_document")
    spans = repeated_spans(rows if unique else rows.distinct(), unique, length).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, found in zip(batch["doc"], _encoded(batch), batch["spans"], strict=True):
                kept, at, removed, runs = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in (found if found is not None else ())):
                    if start > at or not runs:
                        kept.append(text[at:start])
                        runs += 1
                        at = start
                    removed += max(0, stop - at)
                    at = max(at, stop)
                kept.append(text[at:])
                out.append((None if doc == LAST_ID else doc, len(text), removed, runs, b"".join(kept)))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return rows.join(spans, ["doc", "tag"], "left").select("doc", "text", "spans").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document when strings of 100 bytes are kept only where they start first."""
    return remove_repeats(table(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

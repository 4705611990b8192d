"""Secrets in texts, told apart by who holds them.

Values in fixed formats and further strings that look random are candidates. For each candidate the
distinct repositories and owners that hold it are counted over the whole corpus: what many owners hold
was copied from a manual or an example, what few hold may still open something.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import stored, table, text_of

KINDS = ("assign", "access", "hex", "key")
KEY = 3  # kinds before this one are fixed formats
FEW_OWNERS = 3
MIN_BITS = 3.0  # bits a character, by the frequencies within the value
COPIES = 16  # counts are repeated so often for the join, to spread a value that very many texts hold

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYLIKE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
CLASSES = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
FIELDS = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("random", pa.bool_())]
SPANS = "array<struct<start:int,kind:int,end:int,value:string,random:boolean>>"


def looks_random(value: str) -> bool:
    """Whether ``value`` looks generated: many different characters, and letters mixed with digits throughout."""
    bits = -sum(c * math.log2(c / len(value)) for c in Counter(value).values())
    return bits >= MIN_BITS * len(value) and 4 * len(CLASSES.findall(value)) >= len(value)


def candidates(text: str) -> list[tuple[int, int, int, str, bool]]:
    """Start, kind, end and value of everything in ``text`` that may be a secret, and whether it looks random."""
    fixed = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12] if "=" in text or ":" in text else []
    fixed += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    fixed += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    fixed.sort()
    found = [(*s, looks_random(s[3])) for s in fixed]
    passed = reached = 0
    for m in KEYLIKE.finditer(text):
        while passed < len(fixed) and fixed[passed][0] < m.end():
            reached = max(reached, fixed[passed][2])
            passed += 1
        if reached <= m.start() and looks_random(m[0]):
            found.append((m.start(), KEY, m.end(), m[0], True))
    return sorted(found)


def find_secrets(docs: DataFrame, owner: Column | None = None, repository: Column | None = None, few: int = FEW_OWNERS) -> DataFrame:
    """Candidates in every text, with the numbers of owners and repositories that hold each.

    ``owner`` is ``source`` and ``repository`` is ``doc_id`` where none are given; a missing owner counts
    as one owner. Returns, for each row of ``docs``, ``doc_id`` and ``secrets``: an array of start, kind
    (a place in ``KINDS``), end, value, owners, repositories and ``live``. Positions count code points.
    ``live`` marks values that look random and that at most ``few`` owners hold. Null and empty texts
    hold none; other columns are ignored.
    """

    kind = pa.list_(pa.struct(FIELDS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip([n for n, _ in FIELDS], s, strict=True)) for s in candidates(t.as_py())] for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind)], ["doc_id", "owner", "repository", "spans"])

    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        text(docs["source"] if owner is None else owner).alias("owner"),
        text(docs["doc_id"] if repository is None else repository).alias("repository"),
        text_of(docs).alias("text"),
    )
    found = rows.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, owner string, repository string, spans {SPANS}")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secret_candidates")

    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn("hash", F.sha2(F.col("span.value").cast("binary"), 256))
    held = (
        each.groupBy("hash", "owner", "repository")
        .agg(F.lit(1))
        .groupBy("hash", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    )
    secret = F.struct("span.start", "span.kind", "span.end", "span.value", "owners", "repositories", (F.col("span.random") & (F.col("owners") <= few)).alias("live"))
    judged = (
        each.withColumn("copy", F.pmod("row", F.lit(COPIES)).cast("int"))
        .join(held, ["hash", "copy"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    )
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.join(judged, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: those in fixed formats, and live-looking keys that few sources hold.

    ``live`` lists what may still open something, ``copied`` what more sources hold than a secret would.
    """
    found = find_secrets(table(spark, root, "documents"))
    fixed = F.filter("secrets", lambda s: s["kind"] < KEY)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:KEY])),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
        listed(F.filter("secrets", lambda s: (s["kind"] < KEY) | s["live"])).alias("spans"),
        listed(F.filter("secrets", lambda s: s["live"])).alias("live"),
        listed(F.filter("secrets", lambda s: s["owners"] > FEW_OWNERS)).alias("copied"),
    )

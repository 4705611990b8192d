"""Shards of near-equal size along the metadata of documents: a k-d tree over a distributed table.

Each node of the tree is split at the weighted median of the metadata dimension in which it is
widest, until every leaf holds its share of the bytes. Only histograms of a fixed number of cells
per node reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwork.llm.common import stored, table, text_of

DIMENSIONS = ("doc_id", "size", "source", "lang")
CELLS = 1024
TOP = 2**31 - 1
ROWS_PER_BUCKET = 4096


def kd_tree_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Assign every row of ``docs`` to a shard; name the number of shards or the bytes of each.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none),
    ``text_crc32``, ``shard`` and ``slot`` (the row's place in its shard, gapless from 0). Null
    metadata counts as the smallest value, rows equal in a dimension are split by a hash, and an
    empty table gives an empty result. Equal rows may go to different slots in any order.
    """
    text = text_of(docs)
    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        *(
            F.coalesce(F.crc32(F.encode(docs[c].cast("string"), "UTF-8")) if c in docs.columns else F.lit(0), F.lit(0)).cast("long").alias(f"d_{c}")
            for c in ("source", "lang")
        ),
    ).withColumns(
        {
            "d_doc_id": F.coalesce("doc_id", F.lit(0)),
            "d_size": F.col("size"),
            "tie": F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(2**32)),
        }
    )
    rows = stored(rows, "kd_tree_rows")
    total = rows.agg(
        F.count(F.lit(1)), F.sum("size"), *(f(f"d_{d}") for d in DIMENSIONS for f in (F.min, F.max))
    ).first()
    if shards is None:
        shards = max(1, math.ceil((total[1] or 0) / target_bytes))
    if not total[0]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    keys = []
    for i, d in enumerate(DIMENSIONS):
        low, high = total[2 + 2 * i], total[3 + 2 * i]
        scaled = F.floor((F.col(f"d_{d}").cast("double") - float(low)) * TOP / max(1.0, float(high) - float(low)))
        keys.append(F.greatest(F.lit(0), F.least(F.lit(TOP), scaled)).cast("long") * 2**32 + F.col("tie"))
    rows = rows.select("doc_id", "size", "text_crc32", "tie", F.array(*keys).alias("key"), F.lit(0).alias("shard"))
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        splits = _weighted_medians(rows, {s: n for s, n in leaves.items() if n > 1})
        rows = _split(rows, splits)
        for shard, n in list(leaves.items()):
            if n > 1:
                leaves[shard], leaves[shard + n // 2] = n // 2, n - n // 2
    return _with_slots(rows, total[0], shards)


def _weighted_medians(rows: DataFrame, nodes: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """(shard, dimension, first key of the right part, shard of the right part) for each node."""
    inner = rows.where(F.col("shard").isin(list(nodes)))
    extent = inner.groupBy("shard").agg(
        F.sum("size").alias("bytes"), *(f(F.col("key")[i]) for i in range(len(DIMENSIONS)) for f in (F.min, F.max))
    )
    open_, done = {}, []
    for r in extent.collect():
        widths = [r[3 + 2 * i] - r[2 + 2 * i] for i in range(len(DIMENSIONS))]
        dim = max(range(len(widths)), key=widths.__getitem__)
        n = nodes[r["shard"]]
        open_[r["shard"]] = {"dim": dim, "low": r[2 + 2 * dim], "high": r[3 + 2 * dim] + 1, "left": r["bytes"] * (n // 2) / n}
    while open_:
        frame = rows.sparkSession.createDataFrame(
            [(s, x["dim"], x["low"], x["high"], max(1, -(-(x["high"] - x["low"]) // CELLS))) for s, x in open_.items()],
            "shard int, dim int, low long, high long, width long",
        )
        at = F.element_at("key", F.col("dim") + 1)
        cells = (
            rows.join(F.broadcast(frame), "shard")  # one row for each shard at most
            .where((at >= F.col("low")) & (at < F.col("high")))
            .groupBy("shard", F.floor((at - F.col("low")) / F.col("width")).cast("int").alias("cell"), "width")
            .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min(at).alias("first"), F.max(at).alias("last"))
        )
        found: dict[int, list] = {}
        for r in cells.collect():
            found.setdefault(r["shard"], []).append(r)
        for shard, x in list(open_.items()):
            left = x["left"]
            for r in sorted(found[shard], key=lambda r: r["cell"]):
                if r["bytes"] >= left:
                    break
                left -= r["bytes"]
            if r["first"] == r["last"]:
                cut = r["first"] if left < r["bytes"] / 2 else r["first"] + 1
                done.append((shard, x["dim"], cut, shard + nodes[shard] // 2))
                del open_[shard]
            else:
                x |= {"low": r["first"], "high": r["last"] + 1, "left": left}
    return done


def _split(rows: DataFrame, splits: list[tuple[int, int, int, int]]) -> DataFrame:
    frame = rows.sparkSession.createDataFrame(splits, "shard int, dim int, cut long, right int")
    right = F.col("dim").isNotNull() & (F.element_at("key", F.coalesce("dim", F.lit(0)) + 1) >= F.col("cut"))
    return rows.join(F.broadcast(frame), "shard", "left").select(
        "doc_id", "size", "text_crc32", "tie", "key", F.when(right, F.col("right")).otherwise(F.col("shard")).alias("shard")
    )


def _with_slots(rows: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """Number the rows of each shard: hash buckets of bounded size are numbered apart, then put end to end."""
    buckets = max(1, math.ceil(n_rows / shards / ROWS_PER_BUCKET))
    rows = rows.select("doc_id", "size", "text_crc32", "shard", "tie", F.pmod("tie", F.lit(buckets)).alias("bucket"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "bucket").orderBy("tie", "doc_id", "size")
    return (
        rows.withColumn("place", F.row_number().over(inside))
        .join(starts, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return kd_tree_shards(table(spark, root, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Documents that hold benchmark items, also with other numbers, names or units.

Numbers, names and units become typed placeholders, token for token. Windows of the resulting
templates are joined by hash. A window counts only where its values agree with the rest of the
passage, as they do when a question is only re-parameterised: what an item says twice has one value
in the document as well. Different values may become equal, and equal numbers of different things
("2 apples and 2 pears") may become different. A window of nothing but values says no more than any other
row of numbers or names does, so it counts only where all its values are those of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import LAST_ID, ROW_KEY, row_key, stored, table, text_of

WINDOW = 5
COVERAGE = 0.8
BROADCAST_WINDOWS = 1_000_000
SIGNS = r"[\p{P}&&[^']]++"
NUMBER, NAME, UNIT = "¤n", "¤c", "¤u"
UNITS = (
    "mm|cm|m|km|in|inch|inches|ft|foot|feet|yd|yards?|miles?|mi|g|kg|mg|lb|lbs|oz|ml|l|litres?|liters?|"
    "metres?|meters?|grams?|pounds?|ounces?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|"
    "dollars?|euros?|cents?|usd|eur|percent|%|mph|kmh|km/h"
)
# A number behind one of these was named before.
REFERRING = ("the", "these", "those", "all", "same")

# The first word of a sentence, and words that are no names there; others show it by their use in the benchmark.
START = r"((?:^|[.!?:]\p{P}*+\s|\n)[\s\p{P}]*+)\p{L}{2,}+(?![\p{L}\p{N}])"
FIRST = "¤s"
OPENERS = (
    "what which who whom whose when where why how if is are was were do does did can could will would should has have "
    "had the an in on at of for from to by with it he she they we you this that these those there each every all some "
    "find given suppose let calculate compute after before while during and but or so as not no yes"
).split()


def _marked(text: Column, names: bool = True) -> Column:
    """``text`` in lower case with typed placeholders for values; each word stays one word.

    Every capitalised word counts as a name, so that the template does not depend on what stands before.
    """
    # A currency sign belongs to its number.
    out = F.regexp_replace(text, r"(?<![^\s(\"'])[+\-$€£]?\d++(?:[.,:/]\d++)*+", NUMBER)
    out = F.regexp_replace(out, rf"(?i)(?<={NUMBER}\s)(?:{UNITS})(?![^\s.,;:!?)])", UNIT)
    if names:
        out = F.regexp_replace(out, r"(?<![^\s\"'(\[*_“‘«¿¡])\p{Lu}\p{Ll}++(?![\p{L}\p{N}])", NAME)
    return F.lower(out)


def template_tokens(text: Column, names: bool = True) -> Column:
    """Words of ``text`` in lower case without outer punctuation; values stand as typed placeholders.

    Punctuation that stands alone gives no token.
    """
    return words(F.regexp_replace(_marked(text, names), rf"{SIGNS}(?=\s|$)|(?<!\S){SIGNS}(?=\S)", ""))


def template_words(text: Column) -> Column:
    """The word of ``text`` behind each of its template tokens, in lower case without outer punctuation."""
    pairs = F.arrays_zip(words(text).alias("word"), words(_marked(text)).alias("token"))
    return F.transform(F.filter(pairs, lambda x: ~x["token"].rlike(f"^{SIGNS}$")), lambda x: _value(x["word"]))


def words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\r\u000b\f")), r"[ \t\n\r\u000b\f]++", -1)


def _windows(rows: DataFrame, keys: list[str], window: int) -> DataFrame:
    """A row for the hash of every window of ``tokens``; a shorter text is one window."""
    hashed = rows.select(*keys, F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("hashes") - window + 1))
    return hashed.select(*keys, F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, window)))).alias("pos", "hash"))


def _benchmark_tokens(benchmark: DataFrame) -> DataFrame:
    """The tokens of each item: ``item_words``, ``item_template``, ``item_fixed`` and ``forms``.

    A fixed word begins a sentence and is no name: it may stand for itself alone. ``forms`` are the
    templates that the item has in a document which writes it in lower case, or begins sentences elsewhere.
    """
    text = F.col("text")
    items = benchmark.where(F.length(F.btrim("text")) > 0).select("item_id", "text").distinct()
    tokens = F.arrays_zip(
        template_words(text).alias("word"),
        template_tokens(text).alias("written"),
        template_tokens(text, names=False).alias("plain"),
        template_tokens(F.regexp_replace(text, START, f"$1{FIRST}"), names=False).alias("first"),
    )
    places = stored(items.select("item_id", F.xxhash64("item_id", "text").alias("item"), F.posexplode(tokens).alias("place", "t")).select("item_id", "item", "place", "t.*"), "benchmark_tokens")
    first, name = F.col("first").startswith(FIRST), F.col("written").startswith(NAME)
    used = places.where(~first).groupBy("plain").agg(F.sum(F.when(name, -1).otherwise(1)).alias("use")).where("use > 0").select("plain", F.lit(True).alias("common"))
    fixed = first & (~name | F.col("word").isin(OPENERS) | F.col("common").isNotNull())
    forms = {
        "written": F.col("written"),
        "lower": F.col("plain"),
        "inside": F.when(fixed, F.col("plain")).otherwise(F.col("written")),
        "raised": F.when(first, F.regexp_replace("first", FIRST, NAME)).otherwise(F.col("written")),
    }
    row = F.struct("place", "word", fixed.alias("fixed"), *(c.alias(k) for k, c in forms.items()))
    return (
        places.join(used, "plain", "left")
        .groupBy("item", "item_id")
        .agg(F.array_sort(F.collect_list(row)).alias("t"))
        .select(
            "item",
            "item_id",
            F.col("t.word").alias("item_words"),
            F.col("t.written").alias("item_template"),
            F.col("t.fixed").alias("item_fixed"),
            F.array_distinct(F.array(*(F.col(f"t.{k}") for k in forms))).alias("forms"),
        )
    )


def _agreeing(places: Column, slots: Column, window: int) -> Column:
    """The windows at ``places`` without a slot whose value differs from that of most slots it should equal."""

    def clashes(s: Column) -> Column:
        same = lambda t: (t["item"] == s["item"]) & (t["thing"].eqNullSafe(s["thing"]) | s["refers"])
        equal = F.size(F.filter(slots, lambda t: same(t) & (t["doc"] == s["doc"])))
        other = F.size(F.filter(slots, lambda t: same(t) & (t["doc"] != s["doc"])))
        return F.when(s["fixed"], s["item"] != s["doc"]).otherwise(equal <= other)

    # As the element of an array, the clashing places are found once, not for each window.
    found = F.array(F.transform(F.filter(slots, clashes), lambda s: s["place"]))
    return F.get(F.transform(found, lambda c: F.filter(places, lambda p: ~F.exists(c, lambda x: x.between(p, p + window - 1)))), F.lit(0))


def _telling(places: Column, slots: Column, template: Column, window: int) -> Column:
    """The windows at ``places`` that hold a word besides values, or whose values are those of the item."""
    word = lambda p: F.exists(F.slice(template, p + 1, window), lambda t: ~t.isin(NUMBER, NAME, UNIT))
    other = lambda p: F.exists(slots, lambda s: s["place"].between(p, p + window - 1) & (s["item"] != s["doc"]))
    return F.filter(places, lambda p: word(p) | ~other(p))


def contaminated_rows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """The row key of each document that holds a benchmark item, with ``item_id`` and ``coverage``."""
    items = stored(_benchmark_tokens(benchmark), "benchmark_items")
    sizes = items.select("item", F.greatest(F.lit(1), F.size("item_template") - window + 1).alias("windows"))
    forms = items.select("item", F.explode("forms").alias("tokens"))
    keys = stored(_windows(forms, ["item"], window).select("item", "hash", F.col("pos").alias("item_pos")).distinct(), "benchmark_windows")
    if keys.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    rows = docs.select(*row_key(docs), text_of(docs).alias("text"))
    met = stored(_windows(rows.select(*ROW_KEY, template_tokens(F.col("text")).alias("tokens")), ROW_KEY, window).join(keys, "hash").select(*ROW_KEY, "pos", "item", "item_pos"), "template_matches")
    found = (
        met.groupBy(*ROW_KEY, "item")
        .agg(F.countDistinct("item_pos").alias("n"))
        .join(sizes, "item")
        .where(F.col("n") >= F.col("windows") * coverage)
        .select(*ROW_KEY, "item", "windows")
    )
    # Only documents with a candidate are read again, for the values behind the placeholders.
    doc_tokens = (
        rows.join(found.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi")
        .distinct()
        .select(*ROW_KEY, template_words(F.col("text")).alias("doc_words"), template_tokens(F.col("text")).alias("doc_template"))
    )
    lines = (
        met.join(found, [*ROW_KEY, "item"])
        .groupBy(*ROW_KEY, "item", "windows", (F.col("pos") - F.col("item_pos")).alias("shift"))
        .agg(F.collect_set("item_pos").alias("places"))
        .join(doc_tokens, ROW_KEY)
        .join(items.drop("forms"), "item")
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + window - 1))))
    number = lambda p: F.get("item_template", p) == NUMBER
    slots = F.transform(
        F.filter(covered, lambda p: F.get("doc_template", p + F.col("shift")).isin(NUMBER, NAME, UNIT)),
        lambda p: F.struct(
            p.alias("place"),
            F.get("item_words", p).alias("item"),
            F.get("doc_words", p + F.col("shift")).alias("doc"),
            F.when(number(p), F.get("item_words", p + 1)).alias("thing"),
            (number(p) & F.coalesce(F.get("item_words", p - 1).isin(*REFERRING), F.lit(False))).alias("refers"),
            F.get("item_fixed", p).alias("fixed"),
        ),
    )
    return (
        lines.withColumn("slots", slots)
        .withColumn("places", _telling(F.col("places"), F.col("slots"), F.col("item_template"), window))
        .withColumn("places", _agreeing(F.col("places"), F.col("slots"), window))
        .groupBy(*ROW_KEY, "item", "item_id", "windows")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"))
        .where(F.col("n") >= F.col("windows") * coverage)
        .select(*ROW_KEY, "item_id", (F.col("n") / F.col("windows")).alias("coverage"))
    )


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE
) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    Returns ``doc_id``, ``item_id`` and ``coverage``, the share of the item's template windows found
    in the document with consistent placeholder values; pairs below ``coverage`` are left out. Null
    and empty texts hold nothing and are held by nothing; an item shorter than a window counts as
    one window. Repeated rows give one pair.
    """
    doc_id = F.when(F.col("__doc") < LAST_ID, F.col("__doc")).alias("doc_id")
    return contaminated_rows(docs, benchmark, window, coverage).groupBy(doc_id, "item_id").agg(F.max("coverage").alias("coverage"))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = contaminated_rows(docs, benchmark).select(*ROW_KEY).distinct()
    return docs.withColumns(dict(zip(ROW_KEY, row_key(docs), strict=True))).join(leaks, ROW_KEY, "left_anti").select(*docs.columns)


def _value(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), r"^[\p{P}]++|[\p{P}&&[^%]]++$", "")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))

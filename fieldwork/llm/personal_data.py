"""Personal data in texts: fixed formats, and identifiers found through the words around them.

Values of known form are the seeds, and so are values behind a few telling words ("pin", "account").
The one to three words before and after each value are its patterns. Patterns and values form a graph:
a pattern around mostly known values is trusted, its other values become known, and these make further
patterns trusted. What stands in a trusted pattern is an identifier, whatever it looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import ROW_KEY, row_key, stored, table, text_of

# Possessive and with a look at the character before, so that long runs of digits or letters are
# read once; what they match is what the plain patterns match. Numbers start with the digit, as most
# places have none, and only then look at what is before it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone", "cued")

# A possible identifier: a phone number, a word with a digit in it and the groups of digits behind it, or what follows = : #.
PART = r"[^\s\"',;=:#()<>]"
VALUE = rf"{PHONE}|(?<![^\s=:#\"'(])(?:(?={PART}{{0,64}}[0-9]){PART}{{4,}}+|[0-9]{{2,}}+(?= [0-9]{{2}}))(?:[ ][0-9]{{2,}}+)*+|(?<=[\p{{L}}_-] ?[=:#] ?[\"']?){PART}{{6,}}+"
SEED = r"^(?=[^A-Za-z]*+[A-Za-z])(?=[^0-9]*+[0-9])[A-Za-z0-9+/_-]{16,}+$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
TELLING = ("account", "iban", "passport", "password", "pin", "ssn")
WORDS = r"[^\p{L}\p{N}]+"
LONGEST = 3
ROUNDS = 3
MIN_VALUES = 3
MIN_SHARE = 0.5
BLOCK = 256
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _located(text: Column, pattern: str, part: str = "") -> Column:
    """Matches of ``pattern`` as (start, end, value, before, after), counted in code points.

    Positions are added up in blocks, so that a text with many matches does not copy all earlier ones
    for each. ``before`` and ``after`` are the text next to a match, up to the next match. Texts without
    ``part``, which every match has, are not searched.
    """
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string,after:string>>)")
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), between.alias("gap"), F.slice(between, 2, F.lit(2**31 - 1)).alias("next"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value"), F.right(x["gap"], F.lit(99)).alias("before"), F.left(x["next"], F.lit(99)).alias("after"))
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    def walked(pieces: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int"))
        return F.aggregate(
            blocks,
            F.array(F.struct(F.lit(0).alias("at"), none.alias("spans"))),
            lambda done, b: F.concat(
                done, F.array(F.aggregate(F.slice(pieces, b * BLOCK + 1, F.lit(BLOCK)), F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans")), step))
            ),
            lambda done: F.flatten(F.transform(done, lambda d: d["spans"])),
        )

    # The array of one element makes the matches a variable, found once and not for every block.
    found = F.element_at(F.transform(F.array(F.filter(pieces, lambda x: x["hit"].isNotNull())), walked), 1)
    return F.when(text.contains(part) & text.rlike(pattern), found).otherwise(none)


def _spans(text: Column, pattern: str, kind: int, keep, part: str = "") -> Column:
    """Matches of ``pattern`` as (start, kind, end, value); ``keep`` tests a value."""
    kept = F.filter(_located(text, pattern, part), lambda s: keep(s["value"]))
    return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def fixed_formats(text: Column) -> dict[str, Column]:
    """The spans of each fixed format in ``text``, checked for value."""
    return {
        "email": _spans(text, EMAIL, 0, lambda v: F.lit(True), part="@"),
        "ip": _spans(text, IP, 1, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": _spans(text, CARD, 2, _luhn),
        "phone": _spans(text, PHONE, 3, lambda v: F.length(_digits(v)).between(9, 15)),
    }


def known_form(value: Column) -> Column:
    """Whether ``value`` looks like an identifier by itself."""
    card = value.rlike(f"^{CARD}$") & _luhn(value)
    return value.rlike(f"{SEED}|^{EMAIL}$|^{BYTE}(?:\\.{BYTE}){{3}}$|^{PHONE}$") | card


def _patterns(before: Column, after: Column) -> Column:
    """One to three words before a value, and after it, with ``_`` in its place."""
    tidy = lambda c: F.regexp_replace(F.lower(c), "[\"'()]", "")
    words = lambda c: F.filter(F.split(c, r"\s+"), lambda w: w != "")
    left, right = words(F.regexp_replace(tidy(before), r"\s*[=:#]\s*$", ":")), words(tidy(after))
    sides = [F.when(F.size(left) >= k, F.concat(F.array_join(F.slice(left, -k, k), " "), F.lit(" _"))) for k in range(1, LONGEST + 1)]
    sides += [F.when(F.size(right) >= k, F.concat(F.lit("_ "), F.array_join(F.slice(right, 1, k), " "))) for k in range(1, LONGEST + 1)]
    return F.array_compact(F.array(*sides))


def trusted_patterns(found: DataFrame, word_counts: DataFrame, rounds: int = ROUNDS, min_values: int = MIN_VALUES, min_share: float = MIN_SHARE) -> DataFrame:
    """Patterns around identifiers.

    ``found`` holds ``pattern``, ``value`` and ``seed`` for every value in a text, ``word_counts`` each
    ``word`` of the corpus and its ``times``. A pattern is trusted if ``min_share`` of its distinct
    values, ``min_values`` or more, are known, and if its rarest word stands next to a value in
    ``min_share`` of its places: "the" precedes many numbers, but mostly other words. Patterns that end
    in = : or # need no such proof. Values in trusted patterns are known in the next of ``rounds``.
    """
    edges = found.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("times"))
    proven = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"), F.sum("times").alias("times")).where(F.col("values") >= min_values)
    marked = F.col("pattern").endswith(": _")
    rarest = (
        proven.where(~marked)
        .select("pattern", F.col("times").alias("here"), F.explode(F.array_distinct(F.split("pattern", WORDS))).alias("word"))
        .join(word_counts, "word")
        .groupBy("pattern", "here")
        .agg(F.min("times").alias("times"))
        .where(F.col("here") >= min_share * F.col("times"))
    )
    usable = rarest.select("pattern").union(proven.where(marked).select("pattern"))
    edges = stored(edges.join(usable, "pattern").select("pattern", "value", "seed"), "pattern_values")
    for _ in range(rounds):
        trusted = stored(edges.groupBy("pattern").agg(F.avg(F.col("seed").cast("double")).alias("share")).where(F.col("share") >= min_share), "trusted_patterns")
        learned = edges.join(trusted, "pattern").select("value").distinct().withColumn("learned", F.lit(True))
        edges = edges.join(learned, "value", "left").select("pattern", "value", (F.col("seed") | F.col("learned").isNotNull()).alias("seed"))
    return trusted.select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of each row of ``docs``.

    Returns ``doc_id``, ``base`` (spans of e-mail addresses, IP addresses, payment cards and phone
    numbers) and ``cued`` (further identifiers, found by the words around them, that overlap none of
    these). A span is (start, kind, end, value); positions count code points, ``kind`` is a place in
    ``KINDS``. Null and empty texts hold none; each of several equal rows gets its own result.
    """
    rows = docs.select(docs["doc_id"], *row_key(docs), text_of(docs).alias("text"))
    formats = [c.alias(k) for k, c in fixed_formats(F.col("text")).items()]
    found = rows.select("doc_id", *ROW_KEY, *formats, _located(F.col("text"), VALUE).alias("values"))
    found = stored(found.select("doc_id", *ROW_KEY, F.concat("email", "ip", "card", "phone").alias("base"), "values"), "fixed_formats")
    value = F.regexp_replace("v.value", r"[.!?]+$", "")
    values = (
        found.where(F.size("values") > 0)
        .dropDuplicates(ROW_KEY)
        .select(*ROW_KEY, F.explode("values").alias("v"))
        .select(*ROW_KEY, F.col("v.start").alias("start"), value.alias("value"), _patterns(F.col("v.before"), F.col("v.after")).alias("patterns"))
        .withColumn("told", F.exists("patterns", lambda p: p.isin([f"{w}{mark} _" for w in TELLING for mark in ("", ":")])) & F.col("value").rlike("[0-9]"))
        .withColumn("form", known_form(F.col("value")))
    )
    values = stored(values, "possible_identifiers")
    word_counts = rows.select(F.explode(F.split(F.lower("text"), WORDS)).alias("word")).where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    trusted = trusted_patterns(values.select(F.explode("patterns").alias("pattern"), "value", (F.col("told") | F.col("form")).alias("seed")), word_counts)
    place = [*ROW_KEY, "start", "value"]
    behind = values.select(*place, F.explode("patterns").alias("pattern")).join(trusted, "pattern").select(*place)
    further = (
        behind.union(values.where("told").select(*place))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", F.lit(4).alias("kind"), (F.col("start") + F.length("value")).alias("end"), "value")).alias("cued"))
    )
    free = F.filter("cued", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])))
    return found.join(further, ROW_KEY, "left").select("doc_id", "base", F.coalesce(free, F.expr(f"cast(array() as array<{SPAN}>)")).alias("cued"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of the personal data in every document."""
    found = find_personal_data(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("base", "cued")).alias("spans"),
    )

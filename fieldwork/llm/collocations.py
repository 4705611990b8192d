"""Phrases whose words occur together more often than chance, for every language of a corpus.

Tasks count the phrases of their texts by hash, and the sums over all tasks tell which are frequent.
Words come first, then pairs of them, then longer phrases, as these are made of frequent shorter ones; a
filter of fixed size carries the frequent ones from step to step. What it lets through by mistake is
counted too, and dropped for its sum. A last pass spells each frequent phrase in one task that has it.

Hashes have 64 bits, so that the chance of two phrases being taken for one is below one in a million
for a frequent phrase among ten billion others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.common import free_shuffles, stored, table, text_of

SUPPORT = 100
LONGEST = 5
BEST = 2000
STEPS = ((1, 1), (2, 2), (3, LONGEST))  # lengths that are mined together
SHARE = 1 << 25  # bytes of text in which a task counts at once
SLICE = 1 << 21  # bytes of text that are cut into words at once
FILTER_BITS = 27  # a full filter lets more phrases be counted, and changes no result
BATCH = 1 << 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BREAK, SPACE = pa.scalar("\n", pa.large_string()), pa.scalar(" ", pa.large_string())
TOTAL = ""  # stands for all words of a language; no phrase is empty


def words_of(texts: pa.Array) -> pa.DictionaryArray:
    """The words of all texts in order, with a line break after each piece of text."""
    texts = pc.replace_substring(pc.ascii_lower(texts.cast(pa.large_string())), "\t", " ")
    texts = pc.binary_join_element_wise(pc.replace_substring_regex(texts, r"[.,;:!?\n\x0B\f\r]", " \n "), BREAK, SPACE)
    words = pc.split_pattern(texts, " ").flatten()
    return words.filter(pc.not_equal(words, pa.scalar("", pa.large_string()))).dictionary_encode()


def shares(batches: Iterator[pa.RecordBatch], size: int = SHARE) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """The texts of a task in shares of one language each.

    Yields the language and its words as places in a list, with that list. The largest language held
    is given out whenever all texts held pass ``size`` bytes.
    """
    held: dict[str, list] = {}
    weight: dict[str, int] = {}

    def release(lang: str) -> tuple[str, np.ndarray, pa.Array]:
        del weight[lang]
        words = pa.chunked_array(held.pop(lang)).unify_dictionaries()
        return lang, np.concatenate([c.indices.to_numpy() for c in words.chunks]), words.chunk(0).dictionary

    for batch in batches:
        langs, texts = batch.column(0).dictionary_encode(), batch.column(1)
        codes, lengths = langs.indices.to_numpy(), pc.binary_length(texts).to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(codes == code)
            slices = np.cumsum(lengths[rows], dtype=np.int64) // SLICE
            for part in np.split(rows, np.flatnonzero(np.diff(slices)) + 1):
                held.setdefault(lang, []).append(words_of(texts.take(pa.array(part))))
                weight[lang] = weight.get(lang, 0) + int(lengths[part].sum())
                if sum(weight.values()) >= size:
                    yield release(max(weight, key=weight.get))
    for lang in list(held):
        yield release(lang)


def joined(near: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those of all but the last word and that of the last."""
    out = near * FACTOR + later
    out ^= out >> np.uint64(29)
    out *= FACTOR
    return out ^ (out >> np.uint64(32))


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each distinct key, where that key comes first, and how often it comes.

    As ``numpy.unique`` does, in half the memory.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order
    del ordered
    times = np.diff(np.append(starts, len(keys)))
    numbers = np.empty(len(keys), np.int32)
    numbers[order] = np.repeat(np.arange(len(starts), dtype=np.int32), times)
    return numbers, order[starts], times


def phrases(lang: str, ids: np.ndarray, words: pa.Array, known: np.ndarray, tested: int = LONGEST, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of 1 to ``longest`` words; up to ``tested`` words, those that the filter ``known`` lets through.

    A longer phrase is tried only where both shorter ones in it were found. Yields, for each length,
    where every phrase first starts, how often it occurs, and its hash.
    """
    texts = words.to_numpy(zero_copy_only=False)
    word_hashes = joined(pd.util.hash_array(np.array([lang], object), categorize=False), pd.util.hash_array(texts, categorize=False))
    at = np.flatnonzero((texts != "\n")[ids]).astype(np.int32)  # where phrases of the present length start
    keys, before, hashes = ids[at], None, None
    for length in range(1, longest + 1):
        number, first, times = numbered(keys)
        last = word_hashes[ids[at[first] + length - 1]]
        hashes = last if before is None else joined(hashes[before[first]], last)
        if length <= tested:
            found = passed(known, hashes)
            here = found[number]
            yield length, at[first[found]], times[found], hashes[found]
            at, number = at[here], number[here]
        else:
            yield length, at[first], times, hashes
        follows = np.flatnonzero(np.diff(at) == 1)
        keys = number[follows].astype(np.int64) * len(times) + number[follows + 1]
        at, before = at[follows], number[follows]


def with_bits(known: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """The filter ``known`` with the bits of all in column ``hash`` set as well."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS + 6).alias("place")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")
    found = hashes.groupBy(place).agg(F.bit_or(bit).alias("bits")).toArrow()
    known = known.copy()
    known[found["place"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return known


def passed(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter ``known`` lets through."""
    cell = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1


def frequent_phrases(rows: DataFrame, support: int) -> tuple[DataFrame, np.ndarray]:
    """``hash``, ``times`` and a ``task`` that has it, of each phrase that occurs ``support`` times, and their filter."""
    spark = rows.sparkSession
    known, every = np.zeros(1 << (FILTER_BITS - 6), np.uint64), []
    for shortest, longest in STEPS:
        mined = rows.mapInArrow(mine(spark.sparkContext.broadcast(known), shortest, longest), "hash long, times int, task int")
        counted = mined.repartition("hash").groupBy("hash").agg(F.sum("times").alias("times"), F.min("task").alias("task"))
        every.append(stored(counted.where(F.col("times") >= support), "frequent_phrases"))
        known = with_bits(known, every[-1])
        free_shuffles(spark)
    return reduce(DataFrame.unionAll, every), known


def mine(known: Broadcast, shortest: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of ``shortest`` to ``longest`` words in a task, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for share in shares(batches):
            for length, _, times, hashes in phrases(*share, known.value, shortest - 1, longest):
                for k in range(0, len(times) if length >= shortest else 0, BATCH):
                    some = hashes[k : k + BATCH].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[k : k + BATCH].astype(np.int32)), pa.array(np.full(len(some), task, np.int32))], ["hash", "times", "task"])

    return count


def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each phrase and the task that spells it."""
    for batch in batches:
        hashes, tasks = (c.to_numpy().astype(np.int64).view(np.uint64) for c in batch.columns)
        yield pa.RecordBatch.from_arrays([pa.array(joined(hashes, tasks).view(np.int64))], ["hash"])


def spell(filters: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes out the phrases that a task has and is to spell, and counts the words of each language in a row of phrase ``TOTAL``."""
    names = ["lang", "phrase", "words", "hash", "times"]

    def batch(lang: str, texts: pa.Array, length: int, hashes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([lang] * len(times)), texts.cast(pa.string()), pa.array(np.full(len(times), length, np.int32)), pa.array(hashes.view(np.int64)), pa.array(times.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, turns = filters.value
        task = np.uint64(TaskContext.get().partitionId())
        for lang, ids, words in shares(batches):
            breaks = pc.index(words, BREAK).as_py()
            yield batch(lang, pa.array([TOTAL]), 0, np.zeros(1, np.uint64), np.array([np.count_nonzero(ids != breaks)]))
            for length, first, times, hashes in phrases(lang, ids, words, known):
                mine = np.arange(len(first)) if turns is None else np.flatnonzero(passed(turns, joined(hashes, task)))
                for k in range(0, len(mine), BATCH):
                    some = mine[k : k + BATCH]
                    parts = [words.take(pa.array(ids[first[some] + place])) for place in range(length)]
                    yield batch(lang, pc.binary_join_element_wise(*parts, SPACE), length, hashes[some], times[some])

    return write


def phrase_counts(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and of ``times``, where that is ``support`` or more.

    The row of phrase ``TOTAL`` counts all words of the language.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), text_of(docs).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.coalesce(max(spark.sparkContext.defaultParallelism, size // SHARE))
    frequent, known = frequent_phrases(rows, support)
    count = frequent.count()
    # A task spells the phrases that it was found to have. Some are missing where the input is dealt
    # to the tasks anew each time it is read; then every task spells all that it has.
    spoken = with_bits(np.zeros_like(known), frequent.select("hash", "task").mapInArrow(turns_of, "hash long"))
    for turns in (spoken, None):
        spelling = spell(spark.sparkContext.broadcast((known, turns)))
        spelled = stored(rows.mapInArrow(spelling, "lang string, phrase string, words int, hash long, times long"), "spelled_phrases")
        found = spelled.where(F.col("words") > 0).select("lang", "phrase", "words", "hash").distinct().join(frequent.select("hash", "times"), "hash").drop("hash")
        if turns is None or found.count() >= count:
            break
    totals = spelled.where(F.col("words") == 0).groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    return found.unionByName(totals)


def collocations(docs: DataFrame, support: int = SUPPORT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to 5 words of each language, by how much more often than chance they occur.

    Texts are lower-cased (A-Z) and cut at punctuation and line breaks; phrases do not cross a cut. A
    phrase scores by its weakest cut in two: 1000 times its count ``a`` times all ``n`` words, over the
    counts ``l`` and ``r`` of both parts, rounded down. Phrases that a longer one contains at equal
    count are left out. Equal scores are ordered by count, then phrase.

    ``docs`` holds ``text`` and ``lang``; other columns are ignored. Null texts are empty, a missing
    language is ``und``, and every row counts, repeated or not.
    """
    counts = stored(phrase_counts(docs, support), "phrase_counts")
    totals = counts.where(F.col("phrase") == TOTAL).select("lang", F.col("times").alias("n"))
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))
    parts = counts.where((F.col("words") >= 1) & (F.col("words") < LONGEST))
    cuts = (
        found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
        .join(parts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    big = lambda name: f"cast({name} as decimal(19))"
    score = F.expr(f"cast((1000BD * {big('a')} * {big('n')}) div ({big('l')} * {big('r')}) as long)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    # What a phrase two or more words longer contains at equal count, one a word longer does as well.
    longer = (
        found.where("words > 2")
        .select("lang", "a", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, locate(' ', phrase) + 1)"))).alias("phrase"))
        .distinct()
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (
        scored.join(longer, ["lang", "phrase", "a"], "left_anti")
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(table(spark, root, "documents"))


DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), listed AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM listed
), grams AS (
    SELECT lang, k, array_to_string(words[i:i + k - 1], ' ') AS phrase
    FROM starts, range(1, 6) AS lengths(k) WHERE i + k - 1 <= len(words)
), counts AS (
    SELECT lang, phrase, k, count(*) AS times FROM grams GROUP BY ALL HAVING count(*) >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM listed GROUP BY lang
), cuts AS (
    SELECT c.lang, c.phrase, c.k, c.times AS a, n, cut, string_split(c.phrase, ' ') AS words
    FROM counts c JOIN totals USING (lang), range(1, 5) AS places(cut) WHERE cut < c.k
), scored AS (
    SELECT c.lang, c.phrase, a, f.times AS l, s.times AS r, n, cut,
           ((1000::HUGEINT * a * n) // (f.times::HUGEINT * s.times))::BIGINT AS score
    FROM cuts c
    JOIN counts f ON f.lang = c.lang AND f.phrase = array_to_string(words[1:cut], ' ')
    JOIN counts s ON s.lang = c.lang AND s.phrase = array_to_string(words[cut + 1:], ' ')
), weakest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
), kept AS (
    SELECT * FROM weakest w
    WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.lang = w.lang AND c.times >= w.a AND c.phrase <> w.phrase
                      AND contains(' ' || c.phrase || ' ', ' ' || w.phrase || ' '))
), placed AS (
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score FROM kept
)
SELECT * FROM placed WHERE rank <= 2000
"""

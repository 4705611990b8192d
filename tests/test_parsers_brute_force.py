"""Raw-line parsers against a plain-Python reading of the same rules, on
made-up messy lines (odd blanks, bad numbers, wrong field counts)."""

import random
import re

from fieldwork.plans import ngrams, songs

JAVA_BLANK = "[ \t\n\x0b\f\r]"
FLOAT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")


def as_int(text):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def as_float(text):
    return float(text) if text is not None and FLOAT.fullmatch(text) else None


def ngram_reason(line):
    tokens = re.split(JAVA_BLANK + "+", re.sub(JAVA_BLANK + "+$", "", line))
    n = len(tokens)
    if n not in (4, 5):
        return "bad_shape"
    if as_float(tokens[-1]) is None:
        return "bad_volumes"
    year = as_int(tokens[-3])
    if year is None or not 1 <= year <= 2020:
        return "bad_year"
    return "unigram" if n == 4 else "bigram"


def random_ngram_line(rng):
    words = rng.choice([["nut"], ["Chi", "haw"], ["a", "b", "c"], [], ["Éla"]])
    year = rng.choice(["1999", "0", "2021", "19o7", "-", "1850.5", "+2000", "99999999999", "2020"])
    volumes = rng.choice(["3", "1e3", "n/a", "12x", "-", ".5", "7.", "nan", "1d"])
    sep = rng.choice(["\t", " ", "  ", "\t "])
    line = sep.join(words + [year, "1", volumes])
    return rng.choice(["", " ", "\t"]) * rng.randint(0, 1) + line + rng.choice(["", " ", "\t\t"])


def test_ngram_reasons_match_brute_force(spark):
    rng = random.Random(11)
    lines = [random_ngram_line(rng) for _ in range(400)] + ["", "   ", "x 2000 1 1 1 1"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.reason: r.n_lines for r in ngrams.line_reasons(df).collect()}
    expected = {}
    for s in lines:
        expected[ngram_reason(s)] = expected.get(ngram_reason(s), 0) + 1
    assert got == expected


def song_fields(line):
    parts = line.split(",")
    def get(i):
        return re.sub(r"^\s+|\s+$", "", parts[i]) if i < len(parts) else None
    return len(parts), get(0), get(2), get(3), get(165)


def song_reason(line):
    n, _, _, duration, year = song_fields(line)
    if n < 166:
        return "short_record"
    if as_float(duration) is None:
        return "bad_duration"
    if year == "0":
        return "unknown_year"
    if as_int(year) is None:
        return "bad_year"
    return "ok"


def random_song_line(rng):
    title = rng.choice(["Song", '"A, B"', " Pad ", ""])
    duration = rng.choice(["200.5", "", "nan", "0", " 12 ", "x"])
    year = rng.choice(["2005", "0", "", "19x9", " 2001 "])
    width = rng.choice([166, 166, 168, 100, 3])
    fields = [title, "TR0", "Artist", duration] + ["1"] * 161 + [year, "9", "9"]
    return ",".join(fields[:width])


def test_song_parsing_matches_brute_force(spark):
    rng = random.Random(5)
    lines = [random_song_line(rng) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.reason: r.n_lines for r in songs.song_line_reasons(df).collect()}
    expected = {}
    for s in lines:
        expected[song_reason(s)] = expected.get(song_reason(s), 0) + 1
    assert got == expected
    parsed = sorted(((r.title, r.artist, r.duration, r.year) for r in songs.parsed_songs(df).collect()), key=repr)
    brute = sorted(((t, a, as_float(d), as_int(y)) for _, t, a, d, y in map(song_fields, lines)), key=repr)
    assert parsed == brute

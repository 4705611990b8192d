"""Fixed formats against the plain patterns run by Python; cues on values made up for the test."""

import hashlib
import random
import re

import pytest

from fieldwork.llm import personal_data as pii
from tests.llm.frames import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# All addresses and numbers are made up for the test.
TEXTS = [
    None,
    "",
    "é😀 write to a.b@c.example.com_d@e.f, or x@y, or @q.r",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111 or 0000000000000000",
    "hosts 1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255 1.2.3",
    "call +1 (555) 555-0100 now, +12 or +123456789012345678 or +49 30 1234567-",
    "9" * 6000 + " " + "1 " * 3000 + "1.2.3.4",
    "a" * 20000 + "@b.c" + "." * 50,
    "++1 234 567 890 +1-234-567-8901@x.y.z",
    "4111 1111 1111 1111" * 3,
]


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text):
    spans = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(p[-9:]) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), k, m.end(), m[0]))
    return sorted(spans)


def test_fixed_formats_match_the_plain_patterns(spark):
    found = {r["doc_id"]: sorted(map(tuple, r["base"])) for r in pii.find_personal_data(documents(spark, TEXTS)).collect()}
    assert found == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_numbers_start_where_those_of_the_plain_patterns_do():
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choice("01 -.x" if pick.random() < 0.4 else "0123456789.") for _ in range(pick.randint(0, 60)))
        assert [m.span() for m in re.finditer(pii.IP, text)] == [m.span() for m in re.finditer(PLAIN["ip"], text)]
        cards = [m.span() for m in re.finditer(PLAIN["card"], text) if 12 <= len(re.sub("[^0-9]", "", m[0])) <= 19]
        assert [m.span() for m in re.finditer(pii.CARD, text)] == cards


def found_values(spark, texts):
    return {r["doc_id"]: sorted(s["value"] for s in r["cued"]) for r in pii.find_personal_data(documents(spark, texts)).collect()}


def test_patterns_of_known_identifiers_reveal_others(spark):
    # Invented credentials.
    seeds = [f"say secret={i}f3a9c1d7e5b2a8c4{i} here" for i in range(6)]
    found = found_values(spark, [*seeds, "my secret=correct-horse ok", "ratio: nothing-special", "ratio: something-else", "ratio: another-thing"])
    assert found[6] == ["correct-horse"]
    assert found[7] == found[8] == found[9] == []


def test_telling_words_short_values_and_values_with_spaces(spark):
    # Invented numbers.
    found = found_values(spark, ["SSN 123-45-6789", "pin=4821", "the account: 1234 5678 9012.", "In 1984 the 1200 people of the town had 3500 sheep"])
    assert found == {0: ["123-45-6789"], 1: ["4821"], 2: ["1234 5678 9012"], 3: []}


def test_prose_patterns_spread_from_value_to_value(spark):
    # Invented numbers. "badge" is learned from values known behind "pin", "locker" from those behind "badge".
    texts = [f"pin {n}" for n in range(4000, 4004)] + [f"badge {n}" for n in range(4000, 4007)] + [f"locker {n}" for n in range(4004, 4009)]
    texts += [f"the {n}" for n in range(4000, 4004)] + ["the end of the day and the night and the rest"] * 3
    found = found_values(spark, texts)
    assert [found[i] for i in range(16)] == [[t.split()[1]] for t in texts[:16]]
    assert all(found[i] == [] for i in range(16, len(texts)))


def test_trusted_patterns_match_a_plain_loop(spark):
    import random

    pick = random.Random(5)
    rows = [(f"w{pick.randint(0, 25)}{pick.choice([':', ''])} _", f"v{pick.randint(0, 150)}") for _ in range(260)]
    seeds = {f"v{i}" for i in range(0, 150, 4)}
    counts = {f"w{i}": pick.randint(1, 30) for i in range(26)}
    values = {}
    for pattern, value in rows:
        values.setdefault(pattern, []).append(value)
    usable = {p: set(v) for p, v in values.items() if len(set(v)) >= 3 and (":" in p or len(v) >= 0.5 * counts[p.split()[0]])}
    known = set(seeds)
    for _ in range(3):
        trusted = {p for p, v in usable.items() if len(v & known) >= 0.5 * len(v)}
        known |= {v for p in trusted for v in usable[p]}
    found = spark.createDataFrame([(p, v, v in seeds) for p, v in rows], "pattern string, value string, seed boolean")
    times = spark.createDataFrame(list(counts.items()), "word string, times long")
    assert {r[0] for r in pii.trusted_patterns(found, times).collect()} == trusted
    assert 0 < len(trusted) < len(usable)


def test_many_values_in_one_text(spark):
    # Invented keys and numbers.
    text = " ".join(f"key{i}: {i:06d}" for i in range(20000)) + " a@b.cd"
    row = pii.find_personal_data(documents(spark, [text])).first()
    assert [(s["start"], s["value"]) for s in row["base"]] == [(len(text) - 6, "a@b.cd")]


def test_repeated_ids_rows_and_an_empty_table(spark):
    rows = documents(spark, ["a@b.cd", "a@b.cd", "none"], ids=[1, 1, 1])
    assert sorted(len(r["base"]) for r in pii.find_personal_data(rows).collect()) == [0, 1, 1]
    assert pii.find_personal_data(rows.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_query_lists_base_spans_in_order(spark, scale):
    from tests.conftest import data_dir

    for r in pii.personal_data(spark, data_dir(scale)).collect():
        base = [s for s in r["spans"].split(",") if s and not s.startswith("cued")]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] == len(base)

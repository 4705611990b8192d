"""Packed sequences: the tokenizer's own ids, cut and placed without gaps, in few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldwork.llm import packing
from fieldwork.llm.packing import byte_level_encoder, pack_documents, sum_of_squares_packing
from tests.llm.frames import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_gives_the_tokenizers_ids():
    own, theirs, pick = byte_level_encoder(PATH), Tokenizer.from_file(PATH), random.Random(1)
    pool = [chr(c) for c in range(0x600)] + ["<|endoftext|>", "  ", "\n", "'s", "'LL", "the", " of", "😀", "中文"] * 40
    for _ in range(2000):
        text = "".join(pick.choice(pool) for _ in range(pick.randint(0, 25)))
        assert own.encode(text, allowed_special="all") == theirs.encode(text, add_special_tokens=False).ids


def test_places_each_item_where_the_squares_get_smallest():
    # 6 and 5 open bins with gaps 4 and 5; 4 fills the first; 1 makes gap 4 of gap 5 rather than a third bin.
    bins, offsets = sum_of_squares_packing(np.array([6, 5, 4, 1]), 10)
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 6, 5]


def first_fit_decreasing(sizes):
    room = []
    for size in sorted(sizes, reverse=True):
        at = next((i for i, r in enumerate(room) if r >= size), None)
        if at is None:
            at = len(room)
            room.append(1024)
        room[at] -= size
    return len(room)


@pytest.mark.parametrize(("with_ids", "docs_per_shard"), [(False, 8192), (True, 8192), (False, 40)])
def test_round_trip(spark, monkeypatch, with_ids, docs_per_shard):
    monkeypatch.setattr(packing, "DOCS_PER_SHARD", docs_per_shard)
    pick = random.Random(2)
    texts = [None, "", "a", "😀 é"] + [" ".join(pick.choice(["alpha", "be", "c", "9", "\n"]) for _ in range(pick.choice([3, 90, 700, 4000]))) for _ in range(150)]
    theirs = Tokenizer.from_file(PATH)
    rows = pack_documents(documents(spark, texts), PATH, with_ids=with_ids).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*theirs.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (k, at)
            raw = ids[at : at + r["length"]].tobytes()
            assert r["ids_crc32"] == zlib.crc32(raw) and (not with_ids or bytes(r["ids"]) == raw)
            assert r["length"] == 1024 or k == 0
            at += r["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(by_sequence) <= first_fit_decreasing([r["length"] for r in rows]) + 1 + len(texts) // docs_per_shard


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["same words"] * 3, ids=[None, 5, 5])
    assert len({(r["sequence_id"], r["offset"]) for r in pack_documents(docs, PATH).collect()}) == 3
    assert pack_documents(docs.limit(0), PATH).count() == 0

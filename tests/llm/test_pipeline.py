"""The stages in order, on the small tables."""

from collections import Counter

import corpus_pipeline
from fieldwork.llm.common import table
from fieldwork.llm.simhash import near_duplicate_groups
from tests.conftest import data_dir
from tests.llm.frames import documents


def test_stages_keep_columns_and_only_drop(spark):
    root = data_dir("sf0.001")
    docs = table(spark, root, "documents")
    labels = {r["doc_id"]: r["quality"] for r in table(spark, root, "labels").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, root), name)
        assert out.columns == docs.columns
        before, after = ({r["doc_id"] for r in d.select("doc_id").collect()} for d in (docs, out))
        assert after <= before
        if name == "quality":
            assert {d for d in before - after if d in labels} == {d for d in before if labels.get(d) == 0}
        if name == "near_duplicates":
            groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
            assert Counter(groups[d] for d in after) == Counter(set(groups.values()))
        docs = out
    pieces = corpus_pipeline.pack_sequences(spark, docs, root).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.collect()}


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark):
    root = data_dir("sf0.001")
    item = next(r["text"] for r in table(spark, root, "benchmark").collect() if len((r["text"] or "").split()) > 12)
    one, two, three = ("alpha beta gamma delta epsilon zeta", "red green blue white black grey pink", "north east south west up down left")
    # Row 1 was delivered twice, 2 names two texts, and others lack an id.
    rows = [(1, one), (1, one), (2, two), (2, one), (None, two), (None, three), (None, three), (3, item), (3, "iron gold zinc lead tin"), (None, f"{item} again")]
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows])
    found = lambda out: Counter((r["doc_id"], r["text"]) for r in out.collect())
    kept = found(corpus_pipeline.drop_near_duplicates(spark, docs, root))
    assert {k: n for k, n in kept.items() if item not in k[1]} == {(1, one): 1, (2, two): 1, (None, three): 1, (3, "iron gold zinc lead tin"): 1}
    assert found(corpus_pipeline.drop_benchmark_leaks(spark, docs, root)) == Counter(r for r in rows if item not in r[1])


def test_stages_take_an_empty_table(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("sf0.001")).count() == 0

"""Small document tables that the corpus tests build."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    """One row per text; ids count from 0 where none are given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", f"s{k % 3}", None if t is None else len(t)) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, DOCUMENTS)

"""Stages from raw documents to training sequences."""

import corpus_pipeline
from tests.llm.samples import documents


def test_documents_without_any_language_label_stay(spark):
    texts = ["they walked along the river", "été", None, "", "12 !"]
    docs = documents(spark, [(k, t, None, "web", None) for k, t in enumerate(texts)])
    for raw in (docs, docs.drop("lang")):
        kept = corpus_pipeline.identify_language(spark, raw, "")
        assert kept.columns == raw.columns
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_missing_language_labels_are_filled(spark):
    rows = [(1, "they walked along the river", "en", "web", None), (2, "they walked", None, "web", None), (3, "12 !", "en", "web", None)]
    kept = corpus_pipeline.identify_language(spark, documents(spark, rows), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (2, "en")]


def test_different_texts_with_one_id_all_stay(spark):
    rivers, snow, trains = (" ".join(f"{w}{k}" for k in range(30)) for w in ("river", "snow", "train"))
    # The second text of id 5 is a copy of id 3's; its first one is not.
    rows = [(1, rivers), (1, snow), (1, snow), (3, trains), (5, "only here " + rivers[::-1]), (5, trains), (None, snow)]
    docs = documents(spark, [(k, t, "en", "web", len(t)) for k, t in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id or 0, r.text) for r in kept.collect()))
    clean = sorted([(0, snow), (1, rivers), (1, snow), (5, rows[4][1])])
    assert [x for x in found if x[1] != trains] == clean and len(found) == len(clean) + 1

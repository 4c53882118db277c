"""Near-duplicates and repeated passages against brute force."""

import hashlib

import numpy as np

from ledgerline.llm.components import components
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.repeated_text import remove_repeats
from tests.llm.samples import DOCS, documents, text_rows, words


def _sets(rows):
    out = {}
    for doc_id, text, *_ in rows:
        w = (text or "").encode().lower().split()
        out[doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    return out


def _components(sets):
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_equal_brute_force(spark):
    rows = text_rows()
    sets = _sets(rows)
    expected = _components(sets)
    found = {r.doc_id: r for r in near_duplicates(documents(spark)).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(sets[k]), expected[k], expected[k] == k) for k in expected
    }


def test_a_chain_of_edits_is_one_group(spark):
    """Neighbours in the chain are similar, its ends are not."""
    text, rows = words(1, 150), []
    for k in range(12):
        text = text[6:] + words(100 + k, 6)
        rows.append((k, " ".join(text), None, None, None))
    sets = _sets(rows)
    assert not 100 * len(sets[0] & sets[11]) >= 75 * len(sets[0] | sets[11])
    assert {r.component_id for r in near_duplicates(documents(spark, rows)).collect()} == {0}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(words(3, 40))
    rows = [(1, text, None, None, None)] * 2 + [(None, text, None, None, None), (5, text, None, None, None)]
    found = sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in near_duplicates(documents(spark, rows)).collect())
    assert found == [(-1, -1, True), (1, 1, True), (1, 1, True), (5, 1, False)]
    assert near_duplicates(documents(spark, [])).count() == 0
    assert remove_repeats(documents(spark, [])).count() == 0


def test_components_of_long_chains(spark):
    links = spark.range(300).selectExpr("id + 1 AS a", "id AS b").union(spark.sql("SELECT 1000L a, 1001L b UNION ALL SELECT 7L, 7L"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(1, 301)} | {1001: 1000}


def test_removed_words_equal_brute_force(spark):
    seen, expected = set(), {}
    for doc_id, text, *_ in text_rows():
        w = (text or "").encode().split()
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            gone[k : k + 20] |= window in seen
            seen.add(window)
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        expected[doc_id] = (len(w), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode())
    found = remove_repeats(documents(spark).withColumnRenamed("lang", "found"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    assert sum(n for _, n, *_ in expected.values()) > 300


def test_a_document_without_id_comes_last(spark):
    text = " ".join(words(3, 40))
    rows = spark.createDataFrame([(None, text, None, None, None), (9, text, None, None, None)], DOCS)
    assert {r.doc_id: r.n_removed for r in remove_repeats(rows).collect()} == {None: 40, 9: 0}

"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from detectable.llm import ngram_join
from detectable.llm.storage import stored_meanwhile

DOCS = "doc_id long, text string, label string, rep long"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def by_hand(rows, n, percent):
    sets = [(doc, shingles(text, n)) for doc, text, *_ in rows]
    parent = {doc: doc for doc, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: (len(s), root(doc)) for doc, s in sets}


def corpus(seed=3):
    """Made-up texts: chains of edits, large groups of near copies, shared passages, odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("rstuv")
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three four", "É é", "é é"]
    passage = [word() for _ in range(30)]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([12, 40, 90]))]
        for _ in range(rng.randint(1, 14)):
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words) + (" Extra" if rng.random() < 0.2 else ""))
    texts += [" ".join([word() for _ in range(60)] + passage) for _ in range(20)]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t, "x", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("n", "percent", "part", "small"), [(4, 85, 1000, 32), (5, 80, 1000, 32), (4, 85, 5, 32), (5, 80, 5, 2)])
def test_components_equal_all_pairs(spark, monkeypatch, n, percent, part, small):
    monkeypatch.setattr(ngram_join, "PART_SETS", part)
    monkeypatch.setattr(ngram_join, "SMALL_GROUP", small)
    rows = corpus()
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_hand(rows, n, percent)


def test_trie_finds_all_links():
    rng = np.random.default_rng(1)
    for _ in range(60):
        base = rng.choice(400, 60, replace=False)
        sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(1, 60), replace=False), rng.integers(0, 500, rng.integers(0, 8))])).astype(np.uint64) for _ in range(30)]
        labels = np.arange(30)
        ngram_join.trie_links(sets, labels, 70)
        expected = np.arange(30)
        for i in range(30):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 70 * (len(sets[i]) + len(sets[j]) - both):
                    expected[expected == expected[i]] = expected[j]
        assert len(set(zip(labels, expected))) == len(set(labels)) == len(set(expected))


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "", 1), (3, "a b c d e", "", 1), (3, "a b c d e", "", 1)], DOCS)
    got = sorted((str(r.doc_id), r.component_id) for r in ngram_join.near_duplicates(docs).collect())
    assert got == [("3", 3), ("3", 3), ("None", None)]
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_compared_texts_are_stored_in_one_file_a_bucket(spark):
    """Few texts out of many files must not leave a file for each pair of task and bucket."""
    usable = spark.range(0, 400, 1, 8).selectExpr("id as doc_id", "cast(cast(id as string) as binary) as packed")
    shared = spark.range(0, 100, 1, 4).selectExpr("id as rep", "id + 100 as hub")
    with stored_meanwhile(ngram_join._compared_texts(usable, shared), "texts", "rep") as texts:
        assert texts.count() == 200
        assert len(texts.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))

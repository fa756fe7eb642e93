"""Repeated passages against a table of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from detectable.llm import substring_dedup
from detectable.llm.shingles import word_hashes

DOCS = "doc_id long, text string, first long, doc string"


def by_hand(rows, length):
    texts = [(doc, (text or "").encode().split()) for doc, text, *_ in rows]
    windows = Counter(tuple(w[i : i + length]) for _, w in texts for i in range(len(w) - length + 1))
    out = []
    for doc, w in texts:
        gone = {j for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        out.append((doc, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out, key=str)


def corpus():
    """Made-up texts with shared passages, copies, repetition inside a text and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 3)))
    passages = [[word() for _ in range(n)] for n in (8, 12, 13, 40, 200)]
    rows = [None, "", " \t", "a", "a " * 100, " x  y " * 12, "same " * 11 + "end"]
    for _ in range(60):
        words = [word() for _ in range(rng.randint(0, 60))]
        for p in rng.sample(passages, rng.randint(0, 2)):
            at, cut = rng.randint(0, len(words)), rng.randint(0, 5)
            words[at:at] = p[cut:]
        rows.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = [(i, t, 1, "x") for i, t in enumerate(rows)]
    return rows + rows[20:25] + [(999, rows[30][1], 1, "x"), (None, rows[31][1], 1, "x"), (30, "other text with a used id", 1, "x")]


@pytest.mark.parametrize(("length", "group"), [(12, 5000), (35, 5000), (12, 1), (3, 5000)])
def test_removed_words_equal_a_window_table(spark, monkeypatch, length, group):
    monkeypatch.setattr(substring_dedup, "GROUP_STRETCHES", group)
    monkeypatch.setattr(substring_dedup, "TREE_WORDS", 300)
    rows = corpus()
    got = substring_dedup.without_repeats(spark.createDataFrame(rows, DOCS).repartition(3), length).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows, length)


def test_equal_stretches_agree_in_any_chunk():
    """A passage is known again whatever stands before and after it in its chunk."""
    passage, other = [" ".join(f"{x}{i}" for i in range(60)).encode() for x in "ab"]
    alone, among = ([x[y[0] == i] for x in y[2:]] for i, y in (
        (0, substring_dedup._stretches(*word_hashes([passage]), 35)),
        (1, substring_dedup._stretches(*word_hashes([other, passage, other]), 35)),
    ))
    assert len(alone[0]) and all((a == b).all() for a, b in zip(alone, among))


def test_a_window_of_many_texts_is_no_group(spark, monkeypatch):
    """Texts that share a passage in different surroundings: no task gathers the copies of its windows."""
    monkeypatch.setattr(substring_dedup, "GROUP_STRETCHES", 20)
    groups, grow = [0], substring_dedup._tree_repeats

    def watched(stretches, length):
        groups.extend(x["count"] for x in stretches.groupBy("prefix").count().collect())
        return grow(stretches, length)

    monkeypatch.setattr(substring_dedup, "_tree_repeats", watched)
    shared = " ".join(f"s{i}" for i in range(14))
    rows = [(i, " ".join([*(f"a{i}-{j}" for j in range(9)), shared, *(f"b{i}-{j}" for j in range(9))]), 1, "x") for i in range(400)]
    got = substring_dedup.without_repeats(spark.createDataFrame(rows, DOCS), 12).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows, 12)
    assert max(groups) <= 20


def test_empty_table(spark):
    assert substring_dedup.without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_tree_marks_suffixes_with_a_common_prefix():
    words = np.random.default_rng(0).integers(0, 3, 400).astype(np.uint64)
    starts = np.arange(390)
    seen = Counter(tuple(words[i : i + 10]) for i in starts)
    assert substring_dedup.repeated_suffixes(words, starts, 10).tolist() == [seen[tuple(words[i : i + 10])] > 1 for i in starts]

"""The filter audit against a loop over documents, orders and steps."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from detectable.llm import filter_audit

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def plain_audit(docs, labels):
    """(part, order, step) -> counts, one document after another."""
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    first, failed = {}, []
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id > first[text],
        }
        failed.append((doc_id, source or "", {k for k, v in fails.items() if v}))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in failed}:
            for step in range(1, 6):
                out[part, order, step] = Counter()
        for doc_id, part, fails in failed:
            gone = False
            for step, letter in enumerate(order, 1):
                here = out[part, order, step]
                here["unique_fails"] += fails == {letter}
                if letter in fails:
                    here["redundant" if gone else "removed"] += 1
                    if not gone:
                        here["good_lost"] += doc_id in good
                        here["toxic_lost"] += doc_id in toxic
                        shapley[part, letter] += 1
                    gone = True
                here["kept"] += not gone
    return {(*key, *[n[c] for c in COLUMNS], shapley[key[0], key[1][key[2] - 1]]) for key, n in out.items()}


def rows_of(folder_docs, folder_labels):
    return [tuple(r) for r in folder_docs.select("doc_id", "text", "source").collect()], [tuple(r) for r in folder_labels.collect()]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_equals_a_plain_loop(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    got = [tuple(r) for r in filter_audit.filter_interaction_report(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(*rows_of(docs, labels.select("doc_id", "quality", "toxic")))


def test_limits_odd_rows_and_other_columns(spark):
    words = [f"w{i}" for i in range(100)]
    docs = [
        (1, " ".join(words * 2), "a"),  # just enough words, half of them distinct
        (2, " ".join(words * 2)[:-1], "a"),
        (3, " ".join([*words, "w1"] * 2), None),
        (4, "X" + "y" * 49, ""),  # 2 % capitals
        (5, "XY" + "y" * 97, "b"),
        (6, "", "b"), (7, None, "b"), (8, None, None), (9, " \t\n\x0b\x0c\r", "b"), (10, "é|　É", "b"),
        (11, "long words " * 200_000, "b"), (12, "long words " * 200_000, "a"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (5, None, 1), (7, 1, None), (12, 0, 1), (99, 1, 1)]
    docs_frame = spark.createDataFrame([(*d, 0, True, 0) for d in docs], "doc_id long, text string, source string, mask int, good boolean, labelled int")
    labels_frame = spark.createDataFrame([(*x, "n") for x in labels], "doc_id long, quality int, toxic int, part string")
    got = filter_audit.filter_interactions(docs_frame, labels_frame)
    assert {tuple(r) for r in got.collect()} == plain_audit(docs, labels)
    assert filter_audit.filter_interactions(docs_frame.limit(0), labels_frame).count() == 0
    assert filter_audit.filter_interactions(docs_frame, labels_frame.limit(0)).count() == 3 * 600


def test_missing_ids_and_repeated_rows(spark):
    """One of the equal texts passes, whatever their ids."""
    docs = spark.createDataFrame([(None, "x", "a")] * 3 + [(1, "x", "a"), (2, "y", "a"), (2, "y", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (got.kept, got.removed, got.good_lost, got.toxic_lost) == (2, 4, 1, 1)

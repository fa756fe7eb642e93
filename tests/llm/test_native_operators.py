"""Line dedup, decontamination, url rules and mixing against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from detectable.llm import decontaminate, line_dedup, mixing, url_filter

SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with nulls, repeated lines, case and accents, odd spacing and one long text."""
    long_line = "Shared FOOTER line with more than forty characters, É"
    texts = [None, "", "\n", "one", f"{long_line}\nown words 1", f" {long_line.replace('SHARED', 'shared')}\t\nown words 2"]
    texts += [f"head {i}\n{long_line}\n{long_line}  \ntail" for i in range(6)]
    texts += ["alpha beta gamma delta epsilon zeta eta theta iota kappa lambda MU", "x " * 5000 + long_line + "\n" * 3]
    texts += ["\u00a0odd\u2028 spaces\u0085 here " + "É" * 45, "É" * 45, "É" * 44 + "é", " two  words ", "\x00nul \x1f word"]
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_repeated_lines_are_dropped_but_in_the_last_document(docs):
    rows = [(r.doc_id, (r.text or "").split("\n")) for r in docs.collect()]
    holders = defaultdict(set)
    for doc, lines in rows:
        for line in lines:
            holders[lower(line.strip(SPACES))].add(doc)
    expected = {}
    for doc, lines in rows:
        keys = [lower(x.strip(SPACES)) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 40 or len(holders[k]) < 5 or doc == max(holders[k])]
        expected[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == expected
    assert any(n for _, n, _ in got.values())


def test_texts_under_one_id_lose_their_own_lines_only(spark):
    common = "a line that is long enough to be judged by its copies"
    texts = {f"{common}\n{x} first": f"{x} first" for x in "ab"} | {f"{x} second\n{common}": f"{x} second" for x in "cd"}
    unique = "a line of enough characters that no other text has at all\nnor this one, which is long enough as well"
    rows = [(i, text) for i in (None, 7) for text in (*texts, unique)] + [(9, common)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(i, kept) for i in (None, 7) for kept in (*texts.values(), unique)] + [(9, common)]
    assert sorted(((r.doc_id, r.kept) for r in got), key=str) == sorted(expected, key=str)


def test_line_dedup_of_an_empty_table(docs):
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def contamination_by_hand(docs, items, length=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            windows[tuple(w[i : i + length])].add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc] = (len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))
    return out


def test_contamination_report_equals_a_plain_scan(spark, docs, tmp_path):
    items = [(1, "Beta gamma, delta epsilon zeta eta theta iota kappa lambda."), (2, "two words"), (10, "TWO words!"), (3, None), (4, "..."), (5, "é" * 45)]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r[0]: tuple(r[1:]) for r in decontaminate.contamination_report(spark, str(tmp_path)).collect()}
    assert got == contamination_by_hand([(r.doc_id, r.text) for r in docs.collect()], items)
    assert sum(r[4] for r in got.values()) >= 2


def test_decontamination_keeps_clean_documents_and_columns(spark, docs):
    items = spark.createDataFrame([(2, "two words")], "item_id long, text string")
    kept = decontaminate.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 1
    assert decontaminate.without_contaminated(docs, items.limit(0)).count() == docs.count()


def test_large_benchmarks_are_joined_by_shuffle(spark, docs, monkeypatch):
    items = spark.createDataFrame([(2, "two words")], "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    assert decontaminate.contamination(docs, items).count() == 1


def verdict_by_hand(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = lower(host)
    fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts_equal_the_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x=/fr/", "http://example.com/en/", "http://example.com/EN/", "http://com/"]
    urls += ["http://notexample.com/en/a", "http://a.b.net/es/x#y", "http://net/fr/", "http://x.net?/es/", "http://example.com", "a://b://c.com/d"]
    urls += [f"https://h{i}.{'example' if i % 3 else 'other'}.{('com', 'net', 'org')[i % 3]}/{('en', 'es', 'fr')[i // 3 % 3]}/{i}" for i in range(3000)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, path string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: verdict_by_hand(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is not null or verdict <> 'allow'").count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) as key")
    listed = universe.where("key % 7 = 0")
    levels = url_filter.bloom_cascade(listed, universe)
    assert len(levels) > 1
    from pyspark.sql import functions as F

    members = universe.where(url_filter.is_member(levels, F.col("key")))
    assert members.exceptAll(listed).count() == 0 and members.count() == listed.count()


def test_apportionment_equals_seat_by_seat():
    for targets, seats in (([5.0, 3.0, 1.0], 9), ([100.0, 0.4, 0.4, 0.4, 0.4], 7), ([1.0, 1.0, 1.0], 2), ([10.0] + [0.6] * 9, 15), ([0.0, 2.0], 3), ([], 0)):
        quotas = [0] * len(targets)
        for _ in range(seats):
            best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * quotas[i] + 1), -i))
            quotas[best] += 1
        assert mixing.apportion(targets, seats) == quotas


def test_mixture_meets_capped_targets(spark):
    rows = [(i, "w " * (i % 200), "en", f"s{i % 4}" if i % 5 else None, 0) for i in range(2000)] + [(9999, None, "en", "tiny", 0), (10_000, "a b", "en", "tiny2", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mixture(docs, shard_words=20_000).collect()
    again = mixing.mixture(docs.repartition(5), shard_words=20_000).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for r in got:
        assert r.target <= 3 * r.source_size
        assert abs(taken[r.source] - r.target) <= 64 * 10
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got))


def test_mixed_documents_hold_the_taken_words(spark, docs):
    plan = {r.doc_id: r.taken for r in mixing.mixture(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words, originals = defaultdict(int), {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        assert originals[r.doc_id].startswith(r.text) and r.n_chars in (len(r.text),)
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == {k: v for k, v in plan.items() if v}
    assert mixing.mixture(docs.limit(0)).count() == 0

"""The corpus pipeline keeps clean documents and acts on its decisions."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from detectable.llm import decontaminate, mixing, ngram_join
from detectable.llm.columns import word_count

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def text_of(name, n_words=40):
    return " ".join(f"{name}{i}" for i in range(n_words))


def row(doc_id, text):
    return doc_id, text, "en", "web", len(text)


def test_stages_filter_mix_and_write(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, small_dir).persist()
        assert after.schema.names == docs.schema.names
        ids = {r.doc_id for r in after.select("doc_id").collect()}
        assert ids and ids <= kept
        if name == "near duplicates":
            assert ngram_join.near_duplicates(after).where("doc_id <> component_id").count() == 0
        if name == "benchmark passages":
            items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
            assert decontaminate.contamination(after, items).count() == 0
        docs, kept = after, ids
    rows = corpus_pipeline.STAGES[4][1](spark, docs, small_dir)
    assert rows.count() == docs.count()


def test_run_returns_the_last_stage(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_one_row_of_a_group_stays(spark, small_dir):
    rows = [row(1, text_of("a"))] * 4 + [row(1, ""), row(2, text_of("a")), row(2, ""), row(3, text_of("b")), row(4, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), small_dir)
    assert sorted(map(tuple, kept.collect())) == [row(1, text_of("a")), row(3, text_of("b")), row(4, "")]


def test_mix_takes_repeated_rows_as_planned(spark):
    rows = [row(i % 5 or None, text_of(f"x{i % 5}-", 64)) for i in range(20)]
    docs = spark.createDataFrame(rows, DOCS)
    planned = mixing.mixture(docs).agg({"taken": "sum"}).first()[0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.select(word_count(mixed.text).alias("n")).agg({"n": "sum"}).first()[0] == planned == 20 * 64


def test_clean_documents_without_an_id_stay(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy("item_id").first()["text"]
    clean = [r.text for r in docs.where("lang = 'en' and n_chars > 500").orderBy("doc_id").limit(2).collect()]
    rows = spark.createDataFrame([(None, text, None, "web", len(text)) for text in (*clean, f"{clean[0]} {item}")], DOCS)
    known = corpus_pipeline.keep_known_languages(spark, docs.unionByName(rows), small_dir).where("doc_id is null")
    assert known.count() == 3
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, rows, small_dir).count() == 3
    kept = corpus_pipeline.drop_benchmark_passages(spark, rows, small_dir)
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(clean)


def test_stages_keep_clashing_columns_and_take_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = ["lang_pred", "score", "known_doc", "first_doc", "hit_doc", "item_id", "window", "size", "taken"]
    wide = docs.select("*", *[F.lit("own").alias(c) for c in extra])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
        if name != "token files":
            kept = stage(spark, wide, small_dir)
            assert kept.columns == wide.columns
            assert kept.select(*extra).distinct().collect() == [("own",) * len(extra)], name


def test_documents_with_a_language_stay_whatever_their_score(spark, small_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "MIN_SCORE", 1.1)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("text is not null")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, small_dir).collect()}
    assert kept == {r.doc_id for r in docs.where("lang is not null").collect() if any(c.isalpha() for c in r.text)}

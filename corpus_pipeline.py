"""From raw documents to token files: the stages of a training corpus.

Every stage reads what the stage before it kept. ``run`` writes each result to
the shared folder and reads it again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.llm import decontaminate, language, mixing, ngram_join, token_files
from detectable.llm.columns import free_name
from detectable.llm.storage import stored

#: A language found with less probability than this is not trusted, unless the document came with one.
MIN_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, with a missing ``lang`` filled in.

    Null and empty texts and those without letters go, and unlabelled ones whose
    language is found with less than ``MIN_SCORE``. Repeated rows and rows
    without an id are judged like all others.
    """
    found, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    judged = language.identify_language(docs, language.fit_language_model(docs), (found, score))
    known = judged.where((F.col(found) != language.UNKNOWN) & (F.col("lang").isNotNull() | (F.col(score) >= MIN_SCORE)))
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group that shares most of its five-word shingles.

    Rows that share an id are one document; the one with the longest text stays.
    Rows without an id are in no group and all stay, and so do null and empty texts.
    """
    groups = ngram_join.near_duplicates(docs, n=5, percent=80)
    # Blank texts are in no group, so an id with other texts too goes by those.
    first = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id")).where("doc_id = component_id")
    longest = F.max(F.struct(F.char_length("text").alias("length"), F.struct(*docs.columns).alias("row")))
    one_each = docs.where("doc_id is not null").groupBy("doc_id").agg(longest.alias("longest")).select("longest.row.*")
    first_doc = free_name(docs, "first_doc")
    kept = one_each.join(first.select(F.col("doc_id").alias(first_doc)), F.col("doc_id") == F.col(first_doc), "left_semi")
    return kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of any benchmark item.

    Null and empty texts hold none and stay. Each row is judged by its own text.
    """
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources take them.

    A missing source is one of its own. Null and empty texts have no words to
    take. Each of several equal rows counts.
    """
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus, and where each document stands in them.

    A null or empty text is its end id alone; repeated rows are written as often
    as they occur.
    """
    return token_files.tokenized(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn on the documents of ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

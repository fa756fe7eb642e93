"""Drop lines that many documents repeat, keeping the copy in the last document.

Every line is reduced to a 128-bit hash of its normalised text, so lines
themselves are never shuffled. Counting is pre-aggregated in each task, which
makes a line that a third of all documents hold one row per task. The lines of
repeated hashes are then range-partitioned by hash, document and position and
the decision for each is packed into one sparse bitmap per document, known by
its id and a hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.llm.columns import SPACES, ascii_lower

BITS = 64


def lines_of(text: Column) -> Column:
    """Lines between line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column, min_chars: int) -> Column:
    """Hash of the stripped, lower-cased line; null if it is too short to judge."""
    key = F.btrim(line, F.lit(SPACES))
    return F.when(F.char_length(key) >= min_chars, F.md5(ascii_lower(key)))


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines of each document to drop.

    A line of at least ``min_chars`` characters, found in at least ``min_docs``
    documents, is dropped everywhere but in the largest ``doc_id`` that holds it.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and ``dropped``, a map from word number to a 64-bit word
    whose bit ``p % 64`` stands for line ``p``; absent words keep all lines, and
    documents that keep every line have no row. Each row of ``docs`` counts as a
    document; a null ``doc_id`` sorts before all others. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    hashes = F.transform(lines_of(F.col("text")), lambda x: _line_hash(x, min_chars))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), hashes.alias("hashes"))
    repeated = (
        hashed.select("doc_id", F.explode(F.array_distinct("hashes")).alias("hash"))
        .where("hash is not null")
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
        .select("hash", "last_doc")
    )
    lines = hashed.select("doc_id", "text_hash", F.posexplode("hashes").alias("line", "hash")).where("hash is not null")
    dropped = lines.join(repeated, "hash").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    word = F.floor(F.col("line") / BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, line % {BITS})")
    return (
        dropped.groupBy("doc_id", "text_hash", word.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` reduced to ``doc_id, n_lines, n_dropped, kept``, the remaining lines joined again.

    A null text counts as one empty line. See :func:`dropped_line_bitmaps`.
    """
    bitmaps = dropped_line_bitmaps(docs, min_chars, min_docs).withColumnRenamed("doc_id", "bitmap_doc")
    same = F.col("doc_id").eqNullSafe(F.col("bitmap_doc")) & (F.xxhash64("text") == F.col("text_hash"))
    joined = docs.select("doc_id", "text").join(bitmaps, same, "left")
    lines = lines_of(F.col("text"))

    def kept(_, line):
        bits = F.coalesce(F.try_element_at("dropped", F.floor(line / BITS).cast("int")), F.lit(0).cast("long"))
        return F.call_function("getbit", bits, (line % BITS).cast("int")) == 0

    dropped = F.aggregate(F.map_values("dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return joined.select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.filter(lines, kept), "\n"))
        .alias("kept"),
    )


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: lines, dropped lines and a digest of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )

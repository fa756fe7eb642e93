"""Find benchmark passages in training text and remove them.

Benchmark texts become a set of word windows, which is broadcast when its
counted size is small; every window of every document is looked up in it. The
window's own text is the key, so a hit is a true match, not a hash match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.llm.columns import ascii_lower, document_key, free_name

#: Whatever is no ASCII letter or digit and not beyond ASCII parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows up to this number (about 200 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def normalised(text: Column) -> Column:
    """The text's lower-cased words, parted by single blanks; a null text has none."""
    return F.btrim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def _count(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.char_length(words) - F.char_length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("long")


def _windows(words: Column, length: int) -> Column:
    """Every run of ``length`` words, in order of its first word."""
    more = f"(?:[^ ]++ ){{{length - 1}}}" if length > 1 else ""
    return F.regexp_extract_all(words, F.lit(f"(?<![^ ])(?=({more}[^ ]++))"), F.lit(1))


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``window, n_words, items``: each window's text and the sorted ids of the items that hold it.

    An item with fewer words than ``length`` is one window; an item without words has none.
    """
    items = benchmark.select("item_id", normalised(F.col("text")).alias("words")).where("words != ''")
    items = items.withColumn("total", _count(F.col("words")))
    cut = F.when(F.col("total") < length, F.array("words")).otherwise(_windows(F.col("words"), length))
    return (
        items.select("item_id", F.least("total", F.lit(length)).cast("int").alias("n_words"), F.explode(cut).alias("window"))
        .groupBy("window", "n_words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Documents that hold benchmark windows: ``doc_id, spans, items``.

    ``spans`` are the distinct hit windows as (first word, end word), sorted;
    ``items`` the ids of the benchmark items concerned. Rows of one ``doc_id``
    are judged together. Null texts, empty tables and other columns do no harm.
    """
    windows = benchmark_windows(benchmark, length).persist()
    lengths = windows.groupBy("n_words").count().collect()  # at most `length` rows
    small = sum(r["count"] for r in lengths) <= BROADCAST_WINDOWS
    words = docs.select("doc_id", normalised(F.col("text")).alias("words"))
    found = None
    for n in sorted(r["n_words"] for r in lengths) or [length]:
        known = windows.where(F.col("n_words") == n).select("window", "items")
        own = words.select("doc_id", F.posexplode(_windows(F.col("words"), n)).alias("first", "window"))
        hits = own.join(F.broadcast(known) if small else known, "window")
        hits = hits.select("doc_id", F.struct("first", (F.col("first") + n).alias("end")).alias("span"), "items")
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )


def covered_words(spans: Column) -> Column:
    """Words inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(so_far, span):
        new = F.greatest(F.lit(0), span["end"] - F.greatest(so_far["reach"], span["first"]))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda done: done["n"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, with all their columns."""
    keyed, hit_doc = docs.withColumn("doc_id", document_key()), free_name(docs, "hit_doc")
    hit = contamination(keyed, benchmark, length).select(F.col("doc_id").alias(hit_doc))
    return keyed.join(hit, F.col("doc_id") == F.col(hit_doc), "left_anti").withColumn("doc_id", F.col("doc_id.id"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: words, words inside benchmark windows, and the items concerned."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contamination(docs, benchmark).select(
        F.col("doc_id").alias("hit_doc"),
        covered_words(F.col("spans")).alias("hit"),
        F.sort_array(F.transform("items", lambda x: x.cast("string"))).alias("ids"),
    )
    words = docs.select("doc_id", _count(normalised(F.col("text"))).alias("n_words"))
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return words.join(found, F.col("doc_id").eqNullSafe(F.col("hit_doc")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"),
    )

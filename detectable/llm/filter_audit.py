"""What each quality filter removes, alone and behind the others, in every order of applying them.

A document's failures do not depend on the order, so documents are counted
once per part and failure mask. Each of these few cells is then folded along all
orders, and the folds of a part are added up element by element.

The filters, by letter:

* A: fewer than 200 words
* B: fewer than half of the words are distinct
* C: more than 2 % of the characters are capital letters A-Z
* D: one of ``#$%&*|`` occurs
* E: an earlier document, by id, has the same text
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.llm.columns import SPACES

FILTERS = "ABCDE"
ORDERS = ["".join(x) for x in permutations(FILTERS)]
BIT = {letter: 1 << i for i, letter in enumerate(FILTERS)}
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"

#: What a cell adds to each step of each order.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> Column:
    """Mask of the filters A to D that a text fails; it must not be null."""
    words = F.array_remove(F.split(text, f"[{SPACES}]+", -1), "")
    # Bound to a name, so that the words are cut only once.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    masks = F.transform(
        F.array(sizes),
        lambda n: F.when(n["words"] < MIN_WORDS, BIT["A"]).otherwise(0)
        + F.when(100 * n["distinct"].cast("long") < MIN_DISTINCT_PERCENT * n["words"].cast("long"), BIT["B"]).otherwise(0),
    )
    return (
        masks[0]
        + F.when(100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.char_length(text).cast("long"), BIT["C"]).otherwise(0)
        + F.when(text.rlike(SYMBOLS), BIT["D"]).otherwise(0)
    )


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: how many documents of a part fail exactly the filters of ``mask``.

    Texts are compared by their SHA-256. All documents are first counted as
    repeats; then the first of each text is moved to the cell without E. So no
    row is joined to its text's copies, however many there are.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("mask")
    )
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    one = lambda flag: F.coalesce(F.col(flag), F.lit(False)).cast("long").alias(flag)
    facts = facts.join(marks, F.col("doc_id") == F.col("labelled"), "left").select("doc_id", "part", "digest", "mask", one("good"), one("toxic"))

    cell = ["part", "good", "toxic"]
    texts = facts.groupBy("digest", "mask", *cell).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
    per_text = texts.groupBy("digest", "mask").agg(
        F.collect_list(F.struct(*cell, "n")).alias("all"), F.min(F.struct("doc_id", *cell)).alias("first")
    )
    repeat = F.col("mask") + BIT["E"]
    entry = lambda mask, row, n: F.struct(mask.alias("mask"), *[row[c].alias(c) for c in cell], n.cast("long").alias("n"))
    entries = F.concat(
        F.transform("all", lambda row: entry(repeat, row, row["n"])),
        F.array(entry(repeat, F.col("first"), F.lit(-1)), entry(F.col("mask"), F.col("first"), F.lit(1))),
    )
    counted = per_text.select(F.inline(entries))
    total = lambda flag: F.sum(F.col("n") * F.col(flag)).alias(flag)
    return counted.groupBy("part", "mask").agg(F.sum("n").alias("n"), total("good"), total("toxic")).where("n > 0")


def _fold(order: Column) -> Column:
    """What one cell adds to the steps of one order."""

    def step(state: Column, letter: Column) -> Column:
        bit = F.element_at(F.create_map(*[F.lit(x) for pair in BIT.items() for x in pair]), letter)
        fails = F.col("mask").bitwiseAND(bit) != 0
        count = lambda when, value="n": F.when(when, F.col(value)).otherwise(0).cast("long")
        here = fails & ~state["gone"]
        counts = [
            count(~fails & ~state["gone"]), count(here), count(fails & state["gone"]), count(F.col("mask") == bit), count(here, "good"), count(here, "toxic"),
        ]
        added = F.struct(*[c.alias(name) for name, c in zip(COUNTS, counts)])
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(added)).alias("steps"))

    none = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>")
    start = F.struct(F.lit(False).alias("gone"), none.alias("steps"))
    return F.aggregate(F.split(order, ""), start, step, lambda state: state["steps"])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the counts of :data:`COUNTS` and ``shapley``.

    ``docs`` has ``doc_id, text, source`` and ``labels`` has ``doc_id, quality,
    toxic``; other columns are ignored. A part is a source; a null source is the
    part ``''``, and a null text is an empty one. A document without a label is
    neither good nor toxic, one with several is what any of them says. A missing
    id comes before all others; of equal rows, one is the first. A table without
    rows has no parts.
    """
    orders = F.array(*[F.lit(x) for x in ORDERS])
    folded = failure_cells(docs, labels).select("part", F.flatten(F.transform(orders, _fold)).alias("steps"))
    added = lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])
    # A part has at most 32 cells.
    cells = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    merged = cells.select("part", F.aggregate(F.slice("cells", 2, 1 << len(FILTERS)), F.col("cells")[0], lambda a, b: F.zip_with(a, b, added)).alias("steps"))
    rows = merged.select("part", F.posexplode("steps").alias("at", "counts"))
    n = len(FILTERS)
    order = F.element_at(orders, (F.col("at") / n).cast("int") + 1)
    rows = rows.select("part", order.alias("filter_order"), (F.col("at") % n + 1).cast("int").alias("step"), "counts.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    shares = rows.groupBy("part").agg(*[F.sum(F.when(letter == x, F.col("removed")).otherwise(0)).alias(f"of_{x}") for x in FILTERS])
    shapley = reduce(lambda other, x: F.when(letter == x, F.col(f"of_{x}")).otherwise(other), FILTERS, F.lit(None))
    return rows.join(shares, "part").select("part", "filter_order", "step", *COUNTS, shapley.cast("long").alias("shapley"))


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of a folder's ``documents`` by its ``labels``."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))

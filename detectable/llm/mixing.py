"""Mix sources to target weights in whole blocks of words.

Targets follow the weights, held at a multiple of what a source has. Blocks of
equal length are then given out by the Sainte-Lague rule: each goes to the
shard with the highest quotient target / (2 * blocks so far + 1). A source's
documents are spread over shards by hash, so the largest source is as parallel
as the rest, and each shard takes its quota from its documents in seeded order.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from detectable.llm.columns import word_count
from detectable.llm.storage import stored

BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000
MAX_REPEATS = 3


def capped_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total size by weight, no source above ``max_repeats`` times its own.

    What a capped source cannot take is shared among the others by weight.
    """
    left, weight = float(sum(sizes)), float(sum(weights))
    targets = [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (max_repeats * sizes[i] / weights[i], i)):
        targets[i] = min(float(max_repeats * sizes[i]), left * weights[i] / weight if weight > 0 else 0.0)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def apportion(targets: list[float], seats: int) -> list[int]:
    """Sainte-Lague: every seat goes to the highest target / (2 * seats so far + 1), ties to the first.

    Rounding target / divisor already is such an apportionment, of about as many
    seats; only the difference is given out, or taken back, one by one.
    """
    total = sum(targets)
    if total <= 0 or seats <= 0:
        return [0] * len(targets)
    quotas = [math.floor(t * seats / total + 0.5) for t in targets]
    missing = seats - sum(quotas)
    if missing > 0:
        heap = [(-t / (2 * q + 1), i) for i, (t, q) in enumerate(zip(targets, quotas)) if t > 0]
        heapq.heapify(heap)
        for _ in range(missing):
            i = heap[0][1]
            quotas[i] += 1
            heapq.heapreplace(heap, (-targets[i] / (2 * quotas[i] + 1), i))
    elif missing < 0:
        heap = [(t / (2 * q - 1), -i) for i, (t, q) in enumerate(zip(targets, quotas)) if q > 0]
        heapq.heapify(heap)
        for _ in range(-missing):
            i = -heap[0][1]
            quotas[i] -= 1
            heapq.heapreplace(heap, (targets[i] / (2 * quotas[i] - 1) if quotas[i] else math.inf, -i))
    return quotas


def _quotas(shards: list, weights: dict | None, block: int) -> list[tuple]:
    """Rows (source, shard, source_size, target, blocks) from rows (source, shard, size)."""
    sizes: dict = {}
    for r in shards:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = [float(weights.get(s, 0)) if weights else 1.0 + i % 3 for i, s in enumerate(names)]
    named = [(s, w) for s, w in zip(names, weigh) if w > 0]
    target = dict.fromkeys(names, 0.0) | dict(zip([s for s, _ in named], capped_targets([sizes[s] for s, _ in named], [w for _, w in named])))
    wanted = [target[r["source"]] * r["size"] / sizes[r["source"]] if sizes[r["source"]] else 0.0 for r in shards]
    blocks = apportion(wanted, round(sum(wanted) / block))
    return [(r["source"], r["shard"], sizes[r["source"]], target[r["source"]], b) for r, b in zip(shards, blocks)]


def mixture(docs: DataFrame, weights: dict | None = None, seed: int = 17, block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """How many words the mix takes of each document.

    ``weights`` maps sources to weights, others weigh nothing; without it the
    sources weigh 1, 2, 3, repeating in order of code points, null last. Returns
    ``doc_id, source, size, source_size, target, taken``. A shard takes all its
    documents as often as its quota of blocks allows, then the first blocks of
    its seeded order, so at most one document of a shard is cut. ``taken`` never
    exceeds ``MAX_REPEATS`` times ``size``. A null text has size 0; rows with
    equal ``doc_id`` are ordered by size; an empty table gives an empty result.

    The table of shards, one row per source and ``shard_words`` words, goes
    through the driver.
    """
    return _plan(docs, ["doc_id"], weights, seed, block, shard_words)


def _plan(docs: DataFrame, keys: list[str], weights: dict | None, seed: int, block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """:func:`mixture` with the columns ``keys``, ``doc_id`` first, in place of ``doc_id``."""
    spark = docs.sparkSession
    sized = docs.select(*keys, "source", word_count(F.col("text")).alias("size"))
    # Sources are split by their number of rows, which a scan of one column gives.
    rows = docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    per_shard = max(1, shard_words // 200)
    counts = {r["source"]: max(1, -(-r["rows"] // per_shard)) for r in rows.collect()}
    if not counts:
        schema = "source string, source_size long, target double, taken long"
        return sized.join(spark.createDataFrame([], schema), "source").select(*keys, "source", "size", "source_size", "target", "taken")
    order = F.xxhash64(F.lit(seed), "doc_id")
    split = spark.createDataFrame(list(counts.items()), "of string, shards int")
    dealt = sized.join(split, F.col("source").eqNullSafe(F.col("of"))).select(
        *keys, "source", "size", order.alias("order"), F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), "shards").cast("int").alias("shard")
    )
    dealt = stored(dealt, "mixture")
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("source", "shard").collect()
    quotas = spark.createDataFrame(
        _quotas(shards, weights, block), "q_source string, q_shard int, source_size long, target double, blocks long"
    )
    in_shard = W.partitionBy("source", "shard")
    placed = dealt.withColumn("before", F.sum("size").over(in_shard.orderBy("order", "doc_id", "size", *keys[1:]).rowsBetween(W.unboundedPreceding, -1)))
    placed = placed.withColumn("shard_size", F.sum("size").over(in_shard)).join(
        quotas, F.col("source").eqNullSafe(F.col("q_source")) & (F.col("shard") == F.col("q_shard"))
    )
    quota = F.least(F.col("blocks") * block, F.col("shard_size") * MAX_REPEATS)
    whole = F.when(F.col("shard_size") > 0, F.expr("quota div shard_size")).otherwise(0)
    rest = F.col("quota") - F.col("whole") * F.col("shard_size") - F.coalesce("before", F.lit(0))
    return (
        placed.withColumn("quota", quota)
        .withColumn("whole", whole)
        .select(
            *keys, "source", "size", "source_size", "target",
            (F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, weights: dict | None = None, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated as often as taken, a last partial copy cut after its last taken word.

    Each row counts as a document, whatever its ``doc_id``. All columns of
    ``docs`` are kept, and ``n_chars``, if there, follows a cut text. Documents
    not taken have no row.
    """
    # Rows are numbered once and stored, so that plan and documents agree on the numbers.
    numbered = stored(docs.withColumn("_mix_row", F.monotonically_increasing_id()), "numbered")
    plan = _plan(numbered, ["doc_id", "_mix_row"], weights, seed).where("taken > 0").select("_mix_row", F.col("size").alias("_mix_size"), F.col("taken").alias("_mix_taken"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("_mix_taken") / F.col("_mix_size")).cast("int"))
    rows = numbered.join(plan, "_mix_row").withColumn("_mix_copy", F.explode(copies))
    words = F.least("_mix_size", F.col("_mix_taken") - (F.col("_mix_copy") - 1) * F.col("_mix_size"))
    # A piece is a word with the white space after it; white space before the first word is a piece of its own.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?![\x20\x09-\x0D])")
    leading = F.rlike("text", F.lit(r"^[\x20\x09-\x0D]")).cast("int")
    cut = F.array_join(F.slice(pieces, F.lit(1), words.cast("int") + leading), "")
    text = F.when(words >= F.col("_mix_size"), F.col("text")).otherwise(cut)
    return rows.withColumn("text", text).select(*[F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole corpus: per document its size, its source's target and the words taken."""
    mix = mixture(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")

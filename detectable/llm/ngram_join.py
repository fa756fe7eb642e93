"""Find documents whose sets of word n-grams are nearly equal.

Documents with the same set form a class, and one of them stands for it. N-grams
get one order for the whole corpus, rare ones first by a sketch of their
frequencies. Two sets can only be similar enough if the first few n-grams of
both, as many as their size allows to differ, have one in common.

Sets that share such an n-gram first meet its hub, the one with the smallest id;
that settles n-grams of two sets and most groups of near copies. What is left,
unlinked sets of similar size around an n-gram of three or more, is compared
group by group; large groups that overlap are put together as blocks first.

The sets of a group are stored in a trie, common n-grams first, so that what
many sets share is a single path. One walk of the trie adds up the overlap of
each path with all sets at once, and leaves a subtree as soon as no set can
still reach the needed overlap, or all that can are linked already. Blocks of
more sets than a task should hold are split: parts are joined one by one, and
then only sets that did not join the main component meet the other parts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectable.llm.components import components
from detectable.llm.shingles import in_chunks, shingle_sets
from detectable.llm.storage import stored, stored_meanwhile

#: Counters of the frequency sketch, and how many make a row of it. Its size does not depend on the data.
SKETCH = 1 << 20
SKETCH_ROW = 1 << 15
#: Sets, and n-grams in them, that one part of a block holds on average at most.
PART_SETS = 1000
PART_NGRAMS = 1_500_000
#: Sets around one n-gram up to which they are compared as a group of their own.
SMALL_GROUP = 32


def frequency_sketch(docs: DataFrame, n: int) -> np.ndarray:
    """Counts of documents by hashed n-gram: an upper bound of how many documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH, np.int64)
        for batch in batches:
            rows = ((0, (x.as_py() or "").encode()) for x in batch.column(0))
            for chunk in in_chunks(rows):
                grams = np.concatenate(shingle_sets([x[1] for x in chunk], n))
                counts += np.bincount((grams % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
        rows = [row.astype("<u4").tobytes() for row in np.minimum(counts, 2**32 - 1).reshape(-1, SKETCH_ROW)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["row", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "<u4").astype(np.int64) for x in parts["counts"])
        return pd.DataFrame({"row": parts["row"][:1], "counts": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    # Added up in two steps, so that no task holds the counters of all partitions.
    partial = docs.select("text").mapInArrow(count, "row int, counts binary").withColumn("some", F.shiftright(F.spark_partition_id(), 8))
    partial = partial.groupBy("row", "some").applyInPandas(add, "row int, counts binary")
    rows = partial.groupBy("row").applyInPandas(add, "row int, counts binary").collect()
    out = np.zeros(SKETCH, np.uint32)
    for row, counts in rows:
        out[row * SKETCH_ROW : (row + 1) * SKETCH_ROW] = np.frombuffer(counts, "<u4")
    return out


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, class, first, packed``: a digest of each document's set, its first n-grams in corpus order, and its text compressed."""
    sketch = docs.sparkSession.sparkContext.broadcast(frequency_sketch(docs, n))
    kinds = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.binary()), ("first", pa.list_(pa.int64())), ("packed", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            rows = ((i.as_py(), (x.as_py() or "").encode()) for i, x in zip(batch.column(0), batch.column(1)))
            for chunk in in_chunks(rows):
                sets = shingle_sets([x[1] for x in chunk], n)
                first = []
                for s in sets:
                    order = np.lexsort((s, sketch.value[(s % np.uint64(SKETCH)).astype(np.int64)]))
                    first.append(s[order[: len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                columns = [x[0] for x in chunk], [len(s) for s in sets], digests, first, [pack(x[1]) for x in chunk]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, kinds)], schema=kinds)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, class binary, first array<bigint>, packed binary")


def trie_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join similar sets of different ``labels``, enough to connect them.

    Sets are similar if 100 * intersection >= percent * union. ``labels`` are
    changed: afterwards two sets have the same label if links connect them.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Number the n-grams that several sets hold by frequency; the rest cannot overlap.
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ids, shared = rank[ids], counts[ids] > 1
    ids, owner = ids[shared], owner[shared]
    holders = owner[np.argsort(ids, kind="stable")]
    held = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=1))])
    cuts = np.searchsorted(owner, np.arange(len(sets) + 1))
    paths = [np.sort(ids[a:b]) for a, b in zip(cuts, cuts[1:])]

    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths = [paths[i] for i in order]
    place = np.array(order)
    common = np.zeros(len(paths), np.int64)  # leading n-grams shared with the path before
    for i in range(1, len(paths)):
        m = min(len(paths[i - 1]), len(paths[i]))
        differ = paths[i - 1][:m] != paths[i][:m]
        common[i] = differ.argmax() if differ.any() else m

    def overlap(path: np.ndarray) -> np.ndarray:
        """How many n-grams of the path each set holds."""
        lengths = held[path + 1] - held[path]
        at = np.repeat(held[path] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(holders[at], minlength=len(sets))

    most_missing = sizes * (100 - percent) // percent
    least_common = -(-sizes * percent // 100)
    lengths = np.array([len(p) for p in paths])
    links = []
    work = [(0, len(paths), 0, np.zeros(len(sets), np.int64), np.arange(len(sets)))]
    while work:
        lo, hi, depth, so_far, alive = work.pop()
        below = int(common[lo + 1 : hi].min()) if hi - lo > 1 else len(paths[lo])
        if below > depth:
            so_far = so_far + overlap(paths[lo][depth:below])
        inside = labels[place[lo:hi]]
        reach = so_far[alive]
        can = (below - reach <= most_missing[alive]) & (reach + lengths[lo:hi].max() - below >= least_common[alive])
        if (inside == inside[0]).all():
            can &= labels[alive] != inside[0]
        alive = alive[can]
        if not len(alive):
            continue
        if hi - lo == 1:
            x = place[lo]
            similar = alive[100 * so_far[alive] >= percent * (sizes[alive] + sizes[x] - so_far[alive])]
            for label in np.unique(labels[similar]):
                if label != labels[x]:
                    links.append((int(x), int(similar[labels[similar] == label][0])))
                    labels[labels == label] = labels[x]
            continue
        edges = [lo, *(lo + 1 + np.flatnonzero(common[lo + 1 : hi] == below)).tolist(), hi]
        work += [(a, b, below, so_far, alive) for a, b in zip(edges, edges[1:])]
    return links


def _links(groups: DataFrame, keys: list[str], n: int, percent: int) -> DataFrame:
    """Links within each group of rows ``rep, label, packed``."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["rep", "packed"])
        unpack = zstandard.ZstdDecompressor().decompress
        sets = [s for chunk in in_chunks((0, unpack(x)) for x in rows["packed"]) for s in shingle_sets([x[1] for x in chunk], n)]
        reps = rows["rep"].to_numpy()
        links = trie_links(sets, rows["label"].to_numpy().copy(), percent) if len(sets) > 1 else []
        return pd.DataFrame({"a": [reps[i] for i, _ in links], "b": [reps[j] for _, j in links]}, dtype="int64")

    return groups.groupBy(*keys).applyInPandas(join, "a long, b long")


def _compared_texts(usable: DataFrame, shared: DataFrame) -> DataFrame:
    """``rep, packed``: the texts that share a first n-gram with another one; only these are compared.

    They are merged by ``rep`` even where few are left. Stored by ``rep``, each
    bucket is then one file, and not one from every task.
    """
    compared = shared.select(F.explode(F.array("rep", "hub")).alias("rep")).distinct()
    return usable.select(F.col("doc_id").alias("rep"), "packed").join(compared.hint("merge"), "rep", "left_semi")


def _parts(size: str) -> Column:
    """Into how many parts a group of sets is split."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / PART_SETS), F.ceil(F.sum(size) / PART_NGRAMS)).cast("int")


def _part(rep: str) -> Column:
    return F.pmod(F.xxhash64(rep), "parts").cast("int")


def _links_to_hubs(shared: DataFrame, sizes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links of sets to the hubs of their n-grams, and some among sets of one hub."""
    alike = (F.col("size") * 100 >= F.col("least") * percent) & (F.col("most") * 100 >= F.col("size") * percent)
    hub_sizes = sizes.withColumnRenamed("rep", "hub")
    near = stored(shared.select("rep", "size", "hub").distinct().join(hub_sizes, "hub").where(alike).select("rep", "size", "hub"), "near")
    parts = near.groupBy("hub").agg(_parts("size").alias("parts"))
    # Small groups share a trie, a large one has several; the hub is in all of its own.
    tries = -(-near.count() * 4 // PART_SETS) or 1
    block = F.when(F.col("parts") > 1, F.col("hub")).otherwise(-1 - F.pmod(F.xxhash64("hub"), F.lit(tries)))
    members = near.join(parts, "hub").select(block.alias("block"), "rep", _part("rep").alias("part"))
    hubs = parts.select(block.alias("block"), F.col("hub").alias("rep"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    groups = members.unionByName(hubs).distinct().join(texts, "rep").withColumn("label", F.col("rep"))
    return stored(_links(groups, ["block", "part"], n, percent), "joined")


def _open_groups(shared: DataFrame, labels: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What the hubs left: sets around an n-gram, of similar size and not all linked yet.

    Returns the sets with their ``label`` by ``ngram, step``, and those groups
    with their number of sets. Of groups with the same sets one is enough.
    """
    # Sizes of similar sets are at most one step of this scale apart.
    step = F.floor(F.log("size") / max(1.001 * math.log(100 / percent), 1e-9))
    labelled = shared.join(labels, F.col("rep") == F.col("node"), "left").select(
        "ngram", "rep", "size", F.coalesce("component", "rep").alias("label"), F.explode(F.array(step, step - 1)).alias("step")
    )
    digest = F.xxhash64("rep")
    groups = labelled.groupBy("ngram", "step").agg(
        F.min("rep").alias("hub"), F.min("label").alias("one"), F.max("label").alias("other"), F.count(F.lit(1)).alias("sets"),
        F.sum(F.shiftrightunsigned(digest, 32)).alias("high"), F.sum(digest.bitwiseAND(F.lit(2**32 - 1))).alias("low"),
    )
    groups = groups.where("one < other").dropDuplicates(["hub", "sets", "high", "low"])
    return labelled, stored(groups.select("ngram", "step", "hub", "sets"), "groups")


def _links_in_small_groups(labelled: DataFrame, groups: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within groups that fit a trie; several groups share one."""
    tries = -(-(groups.agg(F.sum("sets")).first()[0] or 0) * 4 // PART_SETS) or 1
    trie = F.pmod(F.xxhash64("hub"), F.lit(tries)).alias("trie")
    members = labelled.join(groups, ["ngram", "step"]).select(trie, "rep", "label").distinct()
    return stored(_links(members.join(texts, "rep"), ["trie"], n, percent), "joined")


def _blocks(labelled: DataFrame, groups: DataFrame) -> DataFrame:
    """``rep, size, label, block``: large groups that overlap make one block, so that a set is in one only."""
    open_ = stored(labelled.join(groups, ["ngram", "step"]).select("rep", "size", "label", "hub").distinct(), "open")
    blocks = components(open_.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    members = open_.groupBy("rep").agg(F.max("size").alias("size"), F.min("label").alias("label"))
    return stored(members.join(blocks, F.col("rep") == F.col("node")).select("rep", "size", "label", F.col("component").alias("block")), "blocks")


def _links_in_blocks(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that join the different labels of each block."""
    parts = members.groupBy("block").agg(_parts("size").alias("parts"))
    dealt = stored(members.join(parts, "block").select("rep", "label", "block", "parts", _part("rep").alias("part")), "dealt")
    links = stored(_links(dealt.join(texts, "rep").select("block", "part", "rep", "label", "packed"), ["block", "part"], n, percent), "joined")
    split = dealt.where("parts > 1")
    if split.isEmpty():
        return links
    # Sets outside the largest component of their block meet the parts that they were not in.
    found = components(links.unionByName(dealt.select(F.col("rep").alias("a"), F.col("label").alias("b"))))
    labelled = split.join(found, F.col("rep") == F.col("node"), "left").select("rep", "block", "parts", "part", F.coalesce("component", "rep").alias("label"))
    main = labelled.groupBy("block", "label").count().groupBy("block").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    labelled = stored(labelled.join(main, "block"), "labelled")
    strays = labelled.where("label <> main")
    open_parts = strays.select("block", F.col("part").alias("stray_part")).distinct()
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with_part")
    visiting = strays.select("rep", "label", "block", F.col("part").alias("stray_part"), every)
    hosts = labelled.join(open_parts, "block").select("rep", "label", "block", "stray_part", F.col("part").alias("with_part"))
    meet = visiting.unionByName(hosts).where("stray_part <> with_part").distinct().join(texts, "rep")
    return links.unionByName(stored(_links(meet, ["block", "stray_part", "with_part"], n, percent), "joined"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link if their sets of distinct ``n``-word shingles, ignoring
    the case of A-Z, have an intersection of at least ``percent`` hundredths of
    their union. ``component_id`` is the smallest ``doc_id`` that links lead
    to, a document's own if there are none. A document of fewer words is one
    shingle; null, empty and blank texts have none and link with nothing, nor
    do rows without ``doc_id``. ``doc_id`` must be an integer; rows that share
    one are one document in the components. Other columns are ignored.
    """
    with stored_meanwhile(signatures(docs, n, percent), "signatures") as signed:
        return stored(_with_components(signed, n, percent), "near-duplicates")


def _with_components(signed: DataFrame, n: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates` from the documents' signatures."""
    usable = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(usable.groupBy("class").agg(F.min("doc_id").alias("rep")), "classes")

    # From here on one document stands for its class.
    one_each = usable.join(classes.withColumnRenamed("rep", "doc_id"), ["class", "doc_id"], "left_semi")
    one_each = one_each.select(F.col("doc_id").alias("rep"), F.col("n_shingles").alias("size"), "first")
    firsts = one_each.select("rep", "size", F.explode("first").alias("ngram"))
    # The holders of an n-gram are brought together once, and find their hub there.
    holders = firsts.withColumn("hub", F.min("rep").over(Window.partitionBy("ngram")))
    shared = stored(holders.where("rep <> hub"), "shared")
    sizes = one_each.groupBy("rep").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    texts = _compared_texts(usable, shared)

    # Different texts under one id belong together.
    repeated = usable.groupBy("doc_id").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one < other").select("doc_id")
    same_id = usable.select("doc_id", "class").join(repeated, "doc_id").join(classes, "class").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    with stored_meanwhile(texts, "texts", "rep") as texts:
        links = _links_to_hubs(shared, sizes, texts, n, percent).unionByName(same_id)
        linked = components(links)
        labelled, groups = _open_groups(shared, linked, percent)
        links = links.unionByName(_links_in_small_groups(labelled, groups.where(F.col("sets") <= SMALL_GROUP), texts, n, percent))
        large = groups.where(F.col("sets") > SMALL_GROUP)
        if not large.isEmpty():
            links = links.unionByName(_links_in_blocks(_blocks(labelled, large), texts, n, percent))
    linked = components(links)

    # Documents without words share the class of the empty set, which `usable` leaves out.
    by_class = classes.join(linked, F.col("rep") == F.col("node"), "left").select("class", F.coalesce("component", "rep").alias("component_id"))
    return signed.join(by_class, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the corpus by four-word shingles and a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)

"""Remove long passages that occur more than once anywhere in a corpus.

A passage is repeated if a window of ``length`` words starts in two places. The
windows are the suffixes of all texts, cut to that length, and the answer is in
the deep nodes of their suffix tree. The tree is built in parts:

* Each suffix belongs to the subtree of a prefix of variable length: the one that
  ends with the least-hashed ``GRAM`` words among its first ``length``. Equal
  suffixes have equal prefixes, and neighbouring suffixes mostly share that
  gram, so runs of them travel together as one stretch of text.
* A stretch that occurs as a whole in two places needs no tree, and a gram that
  occurs once has no inner node. What is left, one copy of each different
  stretch of a repeated gram, is small.
* A prefix with more stretches than fit a task is extended to whole windows, which
  have no tree below them: their digests are counted, however many copies there are.
* Within a task a tree grows from the root by ``GRAM`` words a level, keeping only
  nodes with two suffixes or more; those that reach ``length`` are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.llm.shingles import INVERSE, in_chunks, mix, ngram_hashes, powers, word_hashes
from detectable.llm.storage import stored

GRAM = 7
#: Different stretches of one gram up to which they are compared as stretches.
GROUP_STRETCHES = 5000
#: Words that a task builds one tree of, unless a group has more.
TREE_WORDS = 2_000_000


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    out, done = x, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _stretches(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows around the same gram: text number, first word, windows, gram and digest of the run's words.

    A window's gram is the least-hashed one in it, the first of equal ones, so
    that windows of the same words agree on it and on its place in them.
    """
    none = tuple(np.empty(0, np.int64) for _ in range(5))
    gram = min(GRAM, length)
    if len(words) < length:
        return none
    hashes = ngram_hashes(words, gram)
    low = np.uint64(32)
    least = _least((hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1)  # one for each window
    text = np.searchsorted(bounds, np.arange(len(least)), side="right") - 1
    inside = np.arange(len(least)) + length <= bounds[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    if not len(first):
        return none
    stop = np.append(first[1:], len(least))
    stop = np.minimum(stop, bounds[text[first] + 1] - length + 1)
    # The digest of words a to b is a difference of prefix sums, brought to place 0, so that it is the same in any chunk.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(len(words)))])
    digest = (sums[stop + length - 1] - sums[first]) * powers(len(words), INVERSE)[first]
    grams = hashes[(least[first] & np.uint64(2**32 - 1)).astype(np.int64)]
    return text[first], first - bounds[text[first]], stop - first, grams, mix(digest + (stop - first).astype(np.uint64))


def _all_stretches(docs: DataFrame, length: int) -> DataFrame:
    """One row ``doc, gram, digest, first, windows`` for every stretch of every text."""
    kinds = [("gram", pa.int64()), ("digest", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())]
    item = pa.struct(kinds)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks([(i, (x or "").encode()) for i, x in enumerate(batch.column(1).to_pylist())]):
                text, first, windows, gram, digest = _stretches(*word_hashes([x[1] for x in chunk]), length)
                fields = [pa.array(gram.astype(np.uint64).view(np.int64)), pa.array(digest.astype(np.uint64).view(np.int64)), pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))]
                cuts = np.searchsorted(text, np.arange(len(chunk) + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(fields, fields=list(item)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk[0][0], len(chunk)), runs], ["doc", "runs"])

    kind = docs.schema["doc"].dataType.simpleString()
    runs = docs.select("doc", "text").mapInArrow(cut, f"doc {kind}, runs array<struct<gram:bigint,digest:bigint,first:int,windows:int>>")
    return runs.select("doc", F.inline("runs"))


def repeated_suffixes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``length`` words with another.

    Grows a suffix tree level by level: a node's suffixes are split by their
    next words, and a suffix left alone is a leaf, done with.
    """
    node, alive, depth = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while depth < length and len(alive):
        step = min(GRAM, length - depth)
        edge = ngram_hashes(words, step)[starts[alive] + depth]
        _, edge = np.unique(edge, return_inverse=True)
        _, child, count = np.unique(node * (edge.max() + 1) + edge, return_inverse=True, return_counts=True)
        inner = count[child] > 1
        alive, node, depth = alive[inner], child[inner], depth + step
    out = np.zeros(len(starts), bool)
    out[alive] = True
    return out


def _tree_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """``doc, first, end``: repeated windows among stretches ``prefix, doc, first, windows, alone, words``."""
    kind = stretches.schema["doc"].dataType.simpleString()

    def grow(rows: list[dict]) -> tuple[list, np.ndarray, np.ndarray]:
        words, bounds = word_hashes([x["words"] for x in rows])
        windows = np.array([x["windows"] for x in rows])
        row = np.repeat(np.arange(len(rows)), windows)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        repeated = repeated_suffixes(words, bounds[row] + nth, length) & np.array([x["alone"] for x in rows])[row]
        # Neighbouring windows make one span.
        at = np.flatnonzero(repeated)
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > 1) | (np.diff(row[at]) > 0)
        ends = np.append(np.flatnonzero(begins)[1:], len(at)) - 1 if len(at) else at
        first, last = at[begins], at[ends]
        origin = np.array([x["first"] for x in rows], np.int64)
        docs = [rows[i]["doc"] for i in row[first]]
        return docs, origin[row[first]] + nth[first], origin[row[last]] + nth[last] + length

    def grow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {}

        def trees() -> Iterator[list[dict]]:
            group, size, last = [], 0, None
            for batch in batches:
                kinds["doc"] = batch.schema.field("doc").type
                for x in batch.to_pylist():
                    if size > TREE_WORDS and x["prefix"] != last:
                        yield group
                        group, size = [], 0
                    group.append(x)
                    size, last = size + x["windows"] + length, x["prefix"]
            if group:
                yield group

        for group in trees():
            docs, first, end = grow(group)
            yield pa.RecordBatch.from_arrays([pa.array(docs, kinds["doc"]), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc", "first", "end"])

    return stretches.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(grow_all, f"doc {kind}, first int, end int")


def _texts(docs: DataFrame, kinds: DataFrame, length: int, windows: bool = False) -> DataFrame:
    """One copy of each of the stretches ``kinds``: ``prefix, doc, first, windows, alone, words``.

    With ``windows`` every window has a row ``window, doc, first, alone`` instead,
    ``window`` being a digest of its words.
    """
    wanted = kinds.groupBy("one.doc").agg(F.collect_list(F.struct("one.first", "one.windows", "gram", (F.col("copies") == 1).alias("alone"))).alias("wanted"))
    doc = docs.schema["doc"].dataType.simpleString()
    names = ["window", "doc", "first", "alone"] if windows else ["prefix", "doc", "first", "windows", "alone", "words"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            kind = batch.schema.field(0).type
            types = [pa.binary(), kind, pa.int32(), pa.bool_()] if windows else [pa.int64(), kind, pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
            rows = []
            for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                # Of equal rows one is enough.
                if (key := (str(doc), hash(text))) in seen:
                    continue
                seen.add(key)
                words = text.encode().split()
                for x in wanted:
                    first = x["first"]
                    if windows:
                        for i in range(first, first + x["windows"]):
                            rows.append((hashlib.blake2b(b" ".join(words[i : i + length]), digest_size=16).digest(), doc, i, x["alone"]))
                    else:
                        rows.append((x["gram"], doc, first, x["windows"], x["alone"], b" ".join(words[first : first + x["windows"] + length - 1])))
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types)], names)

    fetched = docs.select("doc", "text").join(wanted, "doc").select("doc", "text", "wanted")
    schema = f"window binary, doc {doc}, first int, alone boolean" if windows else f"prefix long, doc {doc}, first int, windows int, alone boolean, words binary"
    return fetched.mapInArrow(fetch, schema)


def _counted_repeats(windows: DataFrame, length: int) -> DataFrame:
    """``doc, first, end``: those of ``window, doc, first, alone`` that occur more than once.

    Counts are added up in each task first, so a window that very many texts
    hold is no large group anywhere.
    """
    windows = stored(windows, "windows")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("window")
    return windows.where("alone").join(repeated, "window").select("doc", "first", (F.col("first") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc, first, end``: words covered by windows of ``length`` words that also start elsewhere.

    ``docs`` has a unique ``doc`` and ``text``. Spans may overlap.
    """
    runs = _all_stretches(docs, length)
    kinds = runs.groupBy("gram", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "first", "windows")).alias("one"))
    kinds = stored(kinds.join(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")), "gram").where("copies > 1 or kinds > 1"), "stretches")

    copied = runs.join(kinds.where("copies > 1").select("gram", "digest"), ["gram", "digest"])
    whole = copied.select("doc", "first", (F.col("first") + F.col("windows") + (length - 1)).alias("end"))

    several, crowded = kinds.where("kinds > 1"), F.col("kinds") > GROUP_STRETCHES
    spans = whole.unionByName(_tree_repeats(_texts(docs, several.where(~crowded), length), length))
    large = several.where(crowded)
    return spans if large.isEmpty() else spans.unionByName(_counted_repeats(_texts(docs, large, length, windows=True), length))


def without_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    Every word inside a window of ``length`` words that also starts anywhere
    else is removed, all copies alike; windows are those of the input. ``kept``
    joins the other words by single blanks. Words are runs without ASCII white
    space, kept as they are. Null and empty texts have none. Repeated rows are
    copies of each other, whatever their ``doc_id``, which may be null. Other
    columns are ignored.
    """
    # A row is known by its id and text; equal rows have equal answers.
    keyed = docs.select("doc_id", "text", F.struct(F.col("doc_id").alias("id"), F.hash("text").alias("text")).alias("doc"))
    spans = repeated_spans(keyed.select("doc", "text"), length)
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    joined = keyed.join(spans, "doc", "left").select("doc_id", "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words, rest, at = (text or "").encode().split(), [], 0
                for first, end in sorted((x["first"], x["end"]) for x in spans or ()):
                    rest += words[at:first]
                    at = max(at, end)
                rest += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"doc_id {ids}, n_words long, n_removed long, kept string")


def substring_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: words, words in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

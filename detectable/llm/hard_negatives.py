"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Rows are indexed by cover trees. One more component makes all vectors equally
long, so the nearest vector is also the one with the highest inner product. Each
tree node is a row, and its covering radius holds all rows below it; with the
query's length it bounds their scores from both sides. A query goes to its most
promising node first, leaves out nodes whose scores lie outside its window or
below its best so far, and scores every row that it meets exactly.

The trees are built once, over blocks of bounded size, and stored. Anchors then
meet them in blocks, first to find their positives, then their negatives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from detectable.llm.storage import stored
from detectable.llm.vectors import best_of_each, first_copies, flat, matrix, products, usable, whole

#: Rows of a tree, and the trees and anchors that meet in one task's group.
TREE_ROWS = 2048
TREES = 4
ANCHORS = 1024

TREE = "width int, tree int, vec_id array<long>, label array<long>, x array<long>, first_child array<int>, radius array<double>"
FOUND = "anchor_id long, nth int, vec_id long, score long"
ANY = 1 << 62


class Tree(NamedTuple):
    """Rows in the order of the tree's levels; the children of node i are ``first_child[i]`` to ``first_child[i + 1]``."""

    vec_id: np.ndarray
    label: np.ndarray
    x: np.ndarray
    first_child: np.ndarray
    radius: np.ndarray


def build_tree(vec_id: np.ndarray, label: np.ndarray, x: np.ndarray) -> Tree:
    """Cover tree of some rows, after making all equally long by one more component.

    The rows below a node lie within its radius. At each level, half as wide as
    the one above, its children are farther apart than the level is wide.
    """
    inner = products(x, x).astype(np.float64)
    squares = np.diag(inner)
    more = np.sqrt(squares.max() - squares)
    distance = np.sqrt(np.maximum(0, 2 * (squares.max() - inner - np.outer(more, more))))
    n = len(x)
    parent, radius = np.full(n, -1), np.zeros(n)
    work = [(0, np.arange(1, n), distance[0].max())]
    while work:
        node, below, width = work.pop()
        radius[node] = distance[node, below].max(initial=0)
        while len(below):
            width /= 2
            close = distance[node, below] <= width
            if width < 1e-3:  # as good as equal
                close[:] = False
            far, below = below[~close], below[close]
            while len(far):
                child, covered = far[0], distance[far[0], far] <= width
                covered[0] = True
                parent[child] = node
                if covered.sum() > 1:
                    work.append((child, far[covered][1:], width))
                far = far[~covered]
    # Level by level, children stand together in the order of their parents.
    children = np.argsort(parent, kind="stable")
    start = np.searchsorted(parent[children], np.arange(n + 1))
    order, first_child, at = np.zeros(n, np.int64), np.zeros(n + 1, np.int64), 1
    for i in range(n):
        first_child[i] = at
        mine = children[start[order[i]] : start[order[i] + 1]]
        order[at : at + len(mine)] = mine
        at += len(mine)
    first_child[n] = n
    return Tree(vec_id[order], label[order], x[order], first_child, radius[order])


class Windows(NamedTuple):
    """What is looked for: for anchor ``who``, the best scores from ``low`` to ``high``."""

    who: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search(tree: Tree, own: np.ndarray, label: np.ndarray, q: np.ndarray, windows: Windows, same: bool, k: int, best: tuple) -> tuple:
    """``best`` with the rows of ``tree`` taken in: window, score and id of up to ``k`` rows for each window.

    Rows have the anchor's label or, unless ``same``, another one. The anchor
    itself is never found.
    """
    who, low, high = windows
    length = np.sqrt((q.astype(np.float64) ** 2).sum(1))[who]
    inner = np.flatnonzero(np.diff(tree.first_child) > 0)
    column = np.full(len(tree.vec_id), -1)
    column[inner] = np.arange(len(inner))
    upper = np.full((len(who), max(1, len(inner))), -np.inf)
    need = low.astype(np.float64)

    def tighten() -> None:
        """A window with ``k`` rows needs no score below the last of them."""
        count = np.bincount(best[0], minlength=len(who))
        full = np.flatnonzero(count >= k)
        need[full] = np.maximum(low[full], best[1][np.cumsum(count)[full] - 1])

    def take(rows: np.ndarray, nodes: np.ndarray) -> None:
        """Score ``nodes`` for the windows ``rows``, and open those with promising rows below."""
        nonlocal best
        anchors, mine = np.unique(who[rows], return_inverse=True)
        score = products(q[anchors], tree.x[nodes])
        wanted = (own[anchors][:, None] != tree.vec_id[nodes]) & ((label[anchors][:, None] == tree.label[nodes]) == same)
        score, wanted = score[mine], wanted[mine]
        at, col = np.nonzero(wanted & (score >= need[rows][:, None]) & (score <= high[rows][:, None]))
        if len(at):
            every = [np.concatenate(x) for x in zip(best, (rows[at], score[at, col], tree.vec_id[nodes[col]]))]
            keep = best_of_each(*every, k)
            best = tuple(x[keep] for x in every)
            tighten()
        opened = column[nodes] >= 0
        if opened.any():
            reach = length[rows][:, None] * tree.radius[nodes[opened]] * (1 + 1e-9) + 1e-3
            close = score[:, opened]
            upper[rows[:, None], column[nodes[opened]]] = np.where(close - reach <= high[rows][:, None], np.minimum(close + reach, high[rows][:, None]), -np.inf)

    tighten()
    everyone = np.flatnonzero(low <= high)
    if len(everyone):
        take(everyone, np.array([0]))
    live = everyone
    while len(live):
        node = upper[live].argmax(1)
        promising = upper[live, node] >= need[live]
        live, node = live[promising], node[promising]
        for c in np.unique(node):
            rows = live[node == c]
            upper[rows, c] = -np.inf
            take(rows, np.arange(tree.first_child[inner[c]], tree.first_child[inner[c] + 1]))
    return best


def _tree_table(key: tuple, rows: pa.Table, copies: int) -> pa.Table:
    vec_id, label, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows)
    keep = first_copies(np.column_stack([label, x]), vec_id, copies)
    tree = build_tree(vec_id[keep], label[keep], x[keep])
    cells = [pa.array([v.ravel()], kind) for v, kind in zip(tree, (*[pa.list_(pa.int64())] * 3, pa.list_(pa.int32()), pa.list_(pa.float64())))]
    return pa.table([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()), *cells], ["width", "tree", *Tree._fields])


def cover_trees(rows: DataFrame, n_rows: int, copies: int) -> DataFrame:
    """One row per tree with the arrays of :class:`Tree`.

    Of equal vectors with one label in a tree only the ``copies`` smallest ids
    are kept; the others can't be among as many best rows.
    """
    trees = -(-n_rows // TREE_ROWS)
    placed = rows.select("vec_id", "label", "x", F.size("x").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int").alias("tree"))
    return placed.groupBy("width", "tree").applyInArrow(lambda key, group: _tree_table(key, group, copies), TREE)


def _search_trees(anchors: pa.Table, trees: pa.Table, same: bool, k: int) -> pa.Table:
    """The best rows of some trees for every window of every anchor."""
    best = (np.empty(0, np.int64),) * 3
    own = anchors["vec_id"].to_numpy()
    count = np.array([len(x) for x in anchors["low"].to_pylist()], np.int64)
    who = np.repeat(np.arange(len(own)), count)
    nth = np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)
    if len(who):
        windows = Windows(who, flat(anchors, "low"), flat(anchors, "high"))
        for row in range(trees.num_rows):
            vec_id, label, x, first_child, radius = (trees[c][row].values.to_numpy(zero_copy_only=False) for c in Tree._fields)
            tree = Tree(vec_id, label, x.reshape(len(vec_id), -1), first_child, radius)
            best = search(tree, own, anchors["label"].to_numpy(), matrix(anchors), windows, same, k, best)
    window, score, vec_id = best
    return pa.table({"anchor_id": own[who[window]], "nth": pa.array(nth[window], pa.int32()), "vec_id": vec_id, "score": score})


def _best_of_trees(anchors: DataFrame, trees: DataFrame, n_anchors: int, n_trees: int, same: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each window among all trees, with their ``rank``."""
    across, down = -(-n_anchors // ANCHORS), -(-n_trees // TREES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ("width", "across", "down")
    a = anchors.withColumn("width", F.size("x")).withColumn("across", F.pmod(F.xxhash64("vec_id"), F.lit(across)).cast("int")).withColumn("down", every(down))
    t = trees.withColumn("down", F.col("tree") % down).withColumn("across", every(across))
    found = a.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInArrow(lambda x, y: _search_trees(x, y, same, k), FOUND)
    rank = F.row_number().over(W.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """For each anchor's best rows of its label, the best ones of other labels that score less, but not much less.

    Both tables hold ``vec_id, label, x``: an id, a whole number and a vector of
    whole numbers, none of them null; ids are unique. An anchor's positives are
    the ``positives`` other rows of its label with the highest inner product. A
    negative scores from ``least_percent`` to ``most_percent`` of the positive;
    the ``negatives`` best are returned as ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Ties go to the smaller id.
    Fewer rows come where fewer exist, and only vectors of equal length meet.
    """
    anchors, rows = stored(anchors.select("vec_id", "label", "x"), "anchors"), stored(rows.select("vec_id", "label", "x"), "rows")
    n_anchors, n_rows = max(1, anchors.count()), max(1, rows.count())
    trees = stored(cover_trees(rows, n_rows, max(positives, negatives) + 1), "trees")
    search_all = lambda windows, same, k: _best_of_trees(windows, trees, n_anchors, -(-n_rows // TREE_ROWS), same, k)

    anywhere = anchors.withColumns({"low": F.array(F.lit(-ANY)), "high": F.array(F.lit(ANY))})
    best = search_all(anywhere, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")
    best = stored(best, "positives")
    floor = lambda hundredths: F.floor((hundredths - F.pmod(hundredths, F.lit(100))) / 100).cast("long")
    edge = F.struct("rank", (-floor(F.col("positive_score") * -least_percent)).alias("low"), floor(F.col("positive_score") * most_percent).alias("high"))
    edges = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    windows = anchors.join(edges, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "x", "edges.low", "edges.high")
    found = search_all(windows, False, negatives).select(
        "anchor_id", F.col("nth") + 1, F.col("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    ).toDF("anchor", "nth", "place", "negative_id", "negative_score")
    joined = best.join(found, (F.col("anchor_id") == F.col("anchor")) & (F.col("rank") == F.col("nth")))
    return joined.select("anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score")


def hard_negative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, where a seventh of the rows had their label moved on by one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    rows = rows.where("vec_id is not null and label is not null").where(usable(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    # Rows of one id count once, with the smallest label and vector.
    each = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(moved.alias("label"), whole(F.col("embedding"), 256).alias("x"))).alias("row"))
    each = stored(each.select("vec_id", "row.label", "row.x"), "vectors")
    return hard_negatives(each.where("vec_id % 50 = 0"), each)

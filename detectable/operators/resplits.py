"""Bucket and arm sums of many re-splits, without a row for each unit and re-split.

Copying the rows once per iteration, as :mod:`detectable.operators.assignment`
does, makes K rows of each. Here a task keeps its rows as they are, hashes
their units for one iteration after another and adds the values up per cell,
so that only sums leave it. Buckets and arms are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectable.functions.digests import UnitDigests
from detectable.functions.hashing import SALT_BASE

# Rows a task holds at a time, and cells it hands over at a time.
ROWS_HELD = 1 << 18
CELLS_HELD = 1 << 18


def resplit_sums(
    rows: DataFrame, keys: list[str], values: list[str], n_buckets: int, n_iter: int, unit: str = "user_id", arms: bool = True
) -> DataFrame:
    """Sums of ``values`` (doubles; NULL if none is known) and ``users``, the number of rows, per cell.

    A cell is a combination of ``keys``, iteration 1..K, variant (with
    ``arms``) and bucket. Rows without a unit have neither variant nor bucket.
    ``unit`` must hold whole numbers.
    """
    splits = ["iteration", *(["variant"] if arms else []), "bucket"]
    narrow = rows.select(*keys, F.col(unit).cast("bigint").alias("_unit"), *[F.col(v).cast("double").alias(f"_{v}") for v in values])
    fields = [*[narrow.schema[k] for k in keys], *[T.StructField(s, T.IntegerType()) for s in splits]]
    fields += [*[T.StructField(v, T.DoubleType()) for v in values], T.StructField("users", T.LongType())]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= ROWS_HELD:
                yield from _cell_sums(pa.Table.from_batches(held), keys, values, n_buckets, n_iter, arms)
                held, count = [], 0
        if count:
            yield from _cell_sums(pa.Table.from_batches(held), keys, values, n_buckets, n_iter, arms)

    # One exchange by unit: few large tasks, as each may hand over every cell.
    dealt = narrow.repartition(rows.sparkSession.sparkContext.defaultParallelism, "_unit")
    return dealt.mapInArrow(cells, schema).groupBy(*keys, *splits).agg(*[F.sum(v).alias(v) for v in values], F.sum("users").alias("users"))


def _cell_sums(table: pa.Table, keys: list[str], values: list[str], n_buckets: int, n_iter: int, arms: bool) -> Iterator[pa.RecordBatch]:
    """The cells of the rows in ``table``."""
    size = table.num_rows
    group, first = np.zeros(size, np.int64), np.zeros(1, np.int64)
    if keys:
        group = table.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        first = np.unique(group, return_index=True)[1]
    labels = table.select(keys).take(pa.array(first)) if keys else None
    known = table["_unit"].is_valid().to_numpy()
    units, place = np.unique(table["_unit"].fill_null(0).to_numpy(), return_inverse=True)
    digests = UnitDigests(units)
    # The last cell of a group is for rows without a unit.
    width = n_buckets * (2 if arms else 1) + 1
    offset = group * width
    columns = []
    for v in values:
        column = table[f"_{v}"]
        some = None if column.null_count == 0 else column.is_valid().to_numpy().astype(np.float64)
        columns.append((column.fill_null(0.0).to_numpy(), some))

    found, held = [], 0
    for i in range(1, n_iter + 1):
        split = (digests.salted(f":b:{(SALT_BASE + i) ** 2}") % np.uint64(n_buckets)).astype(np.int64)
        if arms:
            split += n_buckets * (digests.salted(f":a:{i}") & np.uint64(1)).astype(np.int64)
        cell = offset + np.where(known, split[place], width - 1)
        users = np.bincount(cell, minlength=len(first) * width)
        filled = np.flatnonzero(users)
        sums = []
        for value, some in columns:
            sums.append(np.bincount(cell, value, len(users))[filled])
            sums.append(users[filled] if some is None else np.bincount(cell, some, len(users))[filled])
        found.append((np.full(len(filled), i, np.int32), filled, users[filled], *sums))
        held += len(filled)
        if held >= CELLS_HELD or i == n_iter:
            iteration, filled, users, *sums = (np.concatenate(x) for x in zip(*found))
            at, split = filled // width, filled % width
            nobody = split == width - 1
            arrays = [c.combine_chunks() for c in labels.take(pa.array(at)).columns] if keys else []
            arrays.append(pa.array(iteration))
            if arms:
                arrays.append(pa.array((split // n_buckets).astype(np.int32), mask=nobody))
            arrays.append(pa.array((split % n_buckets).astype(np.int32), mask=nobody))
            arrays += [pa.array(total, mask=some == 0) for total, some in zip(sums[::2], sums[1::2])]
            names = [*keys, "iteration", *(["variant"] if arms else []), "bucket", *values, "users"]
            yield from pa.table([*arrays, pa.array(users.astype(np.int64))], names=names).to_batches()
            found, held = [], 0

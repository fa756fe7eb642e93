"""Deterministic, salted hash assignment of units to buckets and arms.

A unit's bucket in iteration ``i`` is read from the MD5 digest of the text
``'<unit>:b:<(17 + i)^2>'``; its arm is read from ``'<unit>:a:<i>'``. The
first 15 hex digits (60 bits) of the digest are taken as a non-negative
integer, so the value fits a signed bigint and ``pmod`` never sees a sign.

Only the unit and the iteration enter the hash: every row of a unit, in any
vertical, month or table, lands in the same bucket, and the assignment can be
recomputed anywhere (Spark, DuckDB, a notebook) without a lookup table.
Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The salt base of the bucket key: iteration i uses the square of (17 + i).
SALT_BASE = 17
# Hex digits of the MD5 digest that form the hash value (60 bits).
HASH_HEX_DIGITS = 15


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def digest60(key: Column) -> Column:
    """First 60 bits of the lower-case hex MD5 of ``key``, as a bigint."""
    return F.conv(F.substring(F.md5(key), 1, HASH_HEX_DIGITS), 16, 10).cast("bigint")


def bucket_key(unit: Column, iteration: Column) -> Column:
    """Text hashed for the bucket: ``'<unit>:b:<(17 + i)^2>'``."""
    salt = (iteration.cast("bigint") + SALT_BASE) * (iteration.cast("bigint") + SALT_BASE)
    return F.concat(unit.cast("string"), F.lit(":b:"), salt.cast("string"))


def variant_key(unit: Column, iteration: Column) -> Column:
    """Text hashed for the A/A arm: ``'<unit>:a:<i>'``."""
    return F.concat(unit.cast("string"), F.lit(":a:"), iteration.cast("string"))


def bucket_hash(unit: Column, iteration: Column) -> Column:
    """The 60-bit bucket hash; take ``pmod`` by any bucket count."""
    return digest60(bucket_key(unit, iteration))


def bucket_of(unit: Column, iteration: Column, n_buckets) -> Column:
    """Bucket in ``[0, n_buckets)``; ``n_buckets`` may be an int or a Column."""
    return F.pmod(bucket_hash(unit, iteration), _as_column(n_buckets).cast("bigint")).cast("int")


def variant_of(unit: Column, iteration: Column) -> Column:
    """Arm 0 or 1 of an A/A split, independent of the bucket salt."""
    return F.pmod(digest60(variant_key(unit, iteration)), F.lit(2)).cast("int")


def iterations(n_iter) -> Column:
    """Array ``[1, ..., n_iter]`` of iteration numbers, to be exploded."""
    return F.sequence(F.lit(1), _as_column(n_iter).cast("int"))

"""Judge urls by host and path rules through Bloom filter cascades.

A first Bloom filter holds the listed keys; the corpus keys that pass it
wrongly go into a second filter, the listed keys that pass that one into a
third, and so on until no level has a false positive. As every key of the
corpus was tried while building, membership is exact for it, and judging a url
needs a few bit tests instead of a join with the list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.llm.columns import ascii_lower
from detectable.llm.storage import stored

BITS_PER_KEY = 12
HASHES = 6
#: A filter is sent to every executor; a list that needs a larger one is refused, never cut.
MAX_FILTER_BYTES = 256 << 20

#: Host, path and verdict of the rules that the corpus report applies.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


@dataclass
class BloomFilter:
    """Bits that Spark sends out as one binary literal, seven in a byte, so that a byte is an ASCII character."""

    data: bytes
    level: int

    def test(self, key: Column) -> Column:
        def is_set(place: Column) -> Column:
            byte = F.substring(F.lit(self.data), F.floor(place / 7).cast("int") + 1, F.lit(1))
            return F.call_function("getbit", F.ascii(byte.cast("string")), (place % 7).cast("int")) == 1

        return F.forall(_places(key, len(self.data) * 7, self.level), is_set)


def _places(key: Column, n_bits: int, level: int) -> Column:
    """The bits of a key: steps of one hash from another."""
    first = F.pmod(F.xxhash64(F.lit(2 * level), key), F.lit(n_bits))
    step = F.pmod(F.xxhash64(F.lit(2 * level + 1), key), F.lit(n_bits))
    return F.transform(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda i: F.pmod(first + i * step, F.lit(n_bits)))


def bloom_filter(keys: DataFrame, n_keys: int, level: int) -> BloomFilter:
    """Filter of the column ``key``; each task combines its bits before they are shuffled."""
    size = n_keys * BITS_PER_KEY // 7 + 1
    if size > MAX_FILTER_BYTES:
        raise ValueError(f"{n_keys} keys need a filter above {MAX_FILTER_BYTES} bytes")
    data = bytearray(size)
    places = keys.select(F.explode(_places(F.col("key"), size * 7, level)).alias("place"))
    bits = F.bit_or(F.expr("shiftleft(1, cast(place % 7 as int))"))
    for at, byte in places.groupBy(F.floor(F.col("place") / 7).alias("at")).agg(bits).collect():
        data[at] = byte
    return BloomFilter(bytes(data), level)


def bloom_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that together tell exactly which ``key`` of ``universe`` is ``listed``.

    Both tables hold one column ``key``; nulls and repetitions are ignored. An
    empty list gives no filter, and so no members.
    """
    inside = stored(listed.where("key is not null").distinct(), "listed")
    levels: list[BloomFilter] = []
    outside = None
    while n := inside.count():
        levels.append(bloom_filter(inside, n, len(levels)))
        if outside is None:
            passed = universe.where(levels[-1].test(F.col("key"))).distinct().join(inside, "key", "left_anti")
        else:
            passed = outside.where(levels[-1].test(F.col("key")))
        inside, outside = stored(passed, "passed"), inside
    return levels


def is_member(levels: list[BloomFilter], key: Column) -> Column:
    """Whether the cascade lists ``key``, which must come from its universe; false for null."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[i].test(key), answer).otherwise(F.lit(i % 2 == 1))
    return F.when(key.isNull(), F.lit(False)).otherwise(answer)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an absolute url; empty for null and for urls without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return ascii_lower(host), path


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``: a rule fits its host and all
    subdomains where the url's path starts with the rule's path; the longest
    fitting rule wins, ``block`` over ``allow`` for the same key. ``rule`` is its
    host and path. A url that no rule fits is not listed: its rule is null and
    its verdict ``allow``. Columns of ``pages`` with one of the four names are
    replaced.
    """
    keys = rules.select(F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    shapes = sorted(tuple(r) for r in keys.select("labels", "chars").where("key is not null").distinct().collect())
    host, path = host_and_path(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})

    def key_of(labels: int, chars: int) -> Column:
        """The only key by which a rule of this shape can fit the url."""
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars)
        return F.when(fits, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))

    parts = parts.withColumn("_keys", F.array_compact(F.array(F.lit(None).cast("string"), *[key_of(*shape) for shape in shapes])))
    universe = parts.select(F.explode("_keys").alias("key"))
    block = bloom_cascade(keys.where("verdict = 'block'").select("key"), universe)
    allow = bloom_cascade(keys.where("verdict = 'allow'").select("key"), universe)

    def ruled(key: Column) -> Column:
        verdict = F.when(is_member(block, key), "block").when(is_member(allow, key), "allow")
        return F.when(verdict.isNotNull(), F.struct(F.length(key).alias("chars"), key.alias("rule"), verdict.alias("verdict")))

    return (
        parts.withColumn("_best", F.array_max(F.transform("_keys", ruled)))
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit("allow"))})
        .drop("_best", "_keys")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")

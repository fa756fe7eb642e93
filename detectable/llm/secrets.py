"""Find credentials in text, also where they are encoded, and say where they stand.

A text is scanned as it is. Then every stretch of it that looks encoded goes on
a worklist: lines with percent or Unicode escapes, and runs of base64, with any
compressed data inside them unpacked. Each decoded layer is scanned and searched
for further layers, until none is left. A layer that was met before at the same
place ends its chain, in whatever order its escapes were unwrapped. Every layer knows which characters of the text each of its own
characters came from, so findings are reported as spans of the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Percent signs that were escaped over and over are one layer.
PERCENT = re.compile(r"%(?:25){4,}|(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};")
#: A run may go on over line ends, as in mail.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*")
WRAP = re.compile(r"[\r\n\x20\t]+")
#: How gzip, zlib and bzip2 data begin.
PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]")
#: A compressed layer that unpacks to more is taken for a trap and left packed.
MAX_UNPACKED = 64 << 20


class Layer(NamedTuple):
    text: str
    starts: list[int] | range  # of each character, in the original text
    ends: list[int] | range


def findings(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of every credential in plain sight, leftmost first for each kind."""
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        yield from ((0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from ((1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20)
    yield from ((2, *m.span()) for m in HEX.finditer(text))


def _unpacked(data: bytes) -> tuple[bytes, int]:
    """``data`` decompressed and how many bytes of it were packed; as it is and 0 if it is not gzip, zlib or bzip2."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"x" and int.from_bytes(data[:2], "big") % 31 == 0):
        packed = zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        packed = bz2.BZ2Decompressor()
    else:
        return data, 0
    try:
        out = packed.decompress(data, MAX_UNPACKED)
    except (zlib.error, OSError):
        return data, 0  # text that begins like a compressed file
    # Data that was cut off still gives its first part.
    whole = packed.eof or 0 < len(out) < MAX_UNPACKED
    return (out, len(data) - len(packed.unused_data)) if whole else (data, 0)


def _readable(data: bytes) -> str:
    """Text of ``data``, unpacked as often as it is packed; every byte that is no text becomes one lone surrogate."""
    seen = set()
    while data not in seen:
        seen.add(data)
        data, _ = _unpacked(data)
    return data.decode("utf-8", "surrogateescape")


def _unescaped(match: str) -> str | None:
    if match.startswith("%25252525"):
        return "%25"
    if match[0] == "%":
        return _readable(binascii.unhexlify(match.replace("%", "")))
    if match[0] == "&":
        code = int(match[3:-1], 16) if match[2] in "xX" else int(match[2:-1])
    elif match[1] == "u":
        return binascii.unhexlify(match.replace("\\u", "")).decode("utf-16-be", "replace")
    else:
        code = int(match[2:], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _unescaped_lines(layer: Layer, pattern: re.Pattern) -> Iterator[Layer]:
    """Every line with escapes of one kind, all of them decoded; no finding spans lines."""
    text, at = layer.text, 0
    while m := pattern.search(text, at):
        line = text.rfind("\n", 0, m.start()) + 1
        stop = text.find("\n", m.end())
        at = len(text) if stop < 0 else stop
        out, starts, ends, done = [], [], [], line
        for m in pattern.finditer(text, line, at):
            if not (plain := _unescaped(m[0])):
                continue
            out += [text[done : m.start()], plain]
            starts += [*layer.starts[done : m.start()], *[layer.starts[m.start()]] * len(plain)]
            ends += [*layer.ends[done : m.start()], *[layer.ends[m.end() - 1]] * len(plain)]
            done = m.end()
        if out:
            yield Layer("".join([*out, text[done:at]]), starts + [*layer.starts[done:at]], ends + [*layer.ends[done:at]])


def _base64_runs(layer: Layer) -> Iterator[Layer]:
    """Every run of base64, decoded from each of its first four characters, as other text may stand right before it."""
    for m in BASE64.finditer(layer.text):
        run, at = m[0], range(*m.span())
        if "\n" in run:
            at = [i for i in at if layer.text[i] not in "\r\n\x20\t"]
            run = WRAP.sub("", run)
        run = run.replace("+", "-").replace("/", "_")
        for skip in range(4):
            stop = len(run) - ((len(run) - skip) % 4 == 1)
            data = base64.urlsafe_b64decode(run[skip:stop] + "=" * (-(stop - skip) % 4))
            plain = data.decode("utf-8", "surrogateescape")
            # Byte i is in characters i * 4 // 3 to that of its last bit.
            starts = [layer.starts[at[skip + i * 4 // 3]] for i in range(len(data))]
            ends = [layer.ends[at[min(stop - 1, skip + (i * 8 + 7) // 6)]] for i in range(len(data))]
            for packed in PACKED.finditer(data):
                first = packed.start()
                inner, size = _unpacked(data[first:])
                if size:
                    text = _readable(inner)
                    yield Layer(text, [starts[first]] * len(text), [ends[first + size - 1]] * len(text))
            if not plain.isascii():
                sizes = [1 if "\udc80" <= c <= "\udcff" else len(c.encode()) for c in plain]
                last = list(accumulate(sizes))
                starts, ends = [starts[i - n] for i, n in zip(last, sizes)], [ends[i - 1] for i in last]
            yield Layer(plain, starts, ends)


def scan(text: str | None) -> list[tuple[int, int, int, int]]:
    """Sorted (start, kind, end, depth) of a text's credentials; depth 0 is plain sight."""
    if not text:
        return []
    found = {(start, kind, end): 0 for kind, start, end in findings(text)}
    work, seen = [(Layer(text, range(len(text)), range(1, len(text) + 1)), 0)], {(text, 0, len(text))}
    while work:
        layer, depth = work.pop()
        for inner in (*_unescaped_lines(layer, PERCENT), *_unescaped_lines(layer, ESCAPE), *_base64_runs(layer)):
            if not inner.text or (place := (inner.text, inner.starts[0], inner.ends[-1])) in seen:
                continue
            seen.add(place)
            for kind, start, end in findings(inner.text):
                found.setdefault((inner.starts[start], kind, inner.ends[end - 1]), depth + 1)
            work.append((inner, depth + 1))
    return [(*span, depth) for span, depth in sorted(found.items())]


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    ``spans`` are structs of ``kind`` (assign, access or hex), ``start`` and
    ``end`` in code points, end exclusive, and ``depth``, the number of layers
    unwrapped; sorted by start, kind as listed, and end. Null and empty texts
    have none. Other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())])

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b, "depth": d} for a, k, b, d in scan(x.as_py())] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    spans = "array<struct<kind:string,start:bigint,end:bigint,depth:int>>"
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan_all, f"doc_id {ids}, spans {spans}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts and digest of those in plain sight, and all spans."""
    base = F.filter("spans", lambda x: x["depth"] == 0)
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))

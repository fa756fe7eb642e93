"""Write a corpus as flat token-id files and read them back by memory map.

Each partition of the documents, in order of ``doc_id``, becomes three files of
plain little-endian numbers without headers:

* ``<part>.tokens``: the ids of all its documents, one after another, unsigned
  16-bit if the vocabulary fits and 32-bit otherwise;
* ``<part>.offsets``: 64-bit, where each document starts in that file, and its end;
* ``<part>.docs``: the 64-bit document ids, -2**63 for a null.

A manifest table names the parts in order. A part's base, the number of ids
before it in the corpus, is a prefix sum over the manifest, so parts are written
without knowing each other. File names hold a new name for every attempt and
only finished attempts reach the manifest: a task that is lost and run again
does no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from detectable.llm.storage import shared_folder, stored

END_ID = 0
NULL_ID = -(2**63)
#: Encoded pieces that a worker remembers before it starts anew, their longest size, and characters that it encodes at once.
REMEMBERED = 1_500_000
REMEMBERED_BYTES = 200
CHUNK_CHARS = 4_000_000
#: New pieces that are encoded as one text.
TOGETHER = 1000

#: The UTF-8 bytes of each white space character, as a number.
WHITE = [int.from_bytes(x.encode(), "big") for x in map(chr, range(0xD800)) if x.isspace()]

MANIFEST = "part int, path string, n_docs long, n_tokens long, id_bytes int"


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of several texts: at ``starts``, and at a blank after other than white space."""
    blanks = np.flatnonzero(data == 32)
    before = data[blanks - 1].astype(np.int64)
    white = np.isin(before, WHITE)
    wide = np.flatnonzero(before >= 128)
    for width in (2, 3):
        before[wide] |= data[blanks[wide] - width].astype(np.int64) << 8 * (width - 1)
        white[wide] |= np.isin(before[wide], WHITE)
    first = np.zeros(len(data) + 1, bool)
    first[blanks[~white]] = True
    first[starts] = True
    return np.flatnonzero(first)


class PieceEncoder:
    """Byte-level BPE of whole texts that encodes each different piece once.

    Byte-level pre-tokenisation always starts a new token at a blank that
    follows other than white space, so texts can be cut there without changing
    their ids. ``tokenizer`` is the JSON text of such a tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = f"<u{self.id_bytes}"
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        # A token's name has one character for each of its bytes.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for name, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.sizes[number] = len(name)
        # Known pieces and their ids, as two arrays: a dictionary of as many objects takes several times the memory.
        self.pieces = pa.array([], pa.large_string())
        self.piece_ids = pa.array([], pa.large_binary())

    @property
    def known(self) -> list[str]:
        """The pieces that need not be encoded again."""
        return self.pieces.to_pylist()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without an end id, as little-endian numbers."""
        _, starts, data = pa.array(texts, pa.large_string()).buffers()
        starts = np.frombuffer(starts, np.int64)[: len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[: starts[-1]]
        cuts = _cuts(data, starts)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        _, ends, packed = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(cuts, starts)].tolist() if len(ids) else [0] * len(starts)
        packed = memoryview(packed or b"")
        return [bytes(packed[a:b]) for a, b in zip(ends, ends[1:])]

    def _ids_of(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of different pieces, of which only those not yet known are encoded."""
        if len(self.pieces) > REMEMBERED:
            self.pieces, self.piece_ids = self.pieces[:0], self.piece_ids[:0]
        place = pc.index_in(pieces, value_set=self.pieces)
        missing = place.is_null()
        new = pieces.filter(missing)
        new_ids = pa.array(self._encode_pieces(new.to_pylist()), pa.large_binary())
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[missing.to_numpy(zero_copy_only=False)] = len(self.pieces) + np.arange(len(new))
        ids = pa.concat_arrays([self.piece_ids, new_ids]).take(pa.array(place))
        short = pc.less_equal(pc.binary_length(new), REMEMBERED_BYTES)
        self.pieces = pa.concat_arrays([self.pieces, new.filter(short)])
        self.piece_ids = pa.concat_arrays([self.piece_ids, new_ids.filter(short)])
        return ids

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces."""
        found = [b""] * len(pieces)
        special = [x for x in self.special if any(x in piece for piece in pieces)]
        together = []
        for i, piece in enumerate(pieces):
            if piece[0] == " " and not piece[1:2].isspace() and len(piece) > 1 and not (special and any(x in piece for x in special)):
                together.append(i)
            else:
                found[i] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, self.kind).tobytes()
        # Encoded as one text, each piece's ids end where its bytes do.
        for k in range(0, len(together), TOGETHER):
            own = together[k : k + TOGETHER]
            [encoded] = self.tokenizer.encode_batch_fast(["".join([pieces[i] for i in own])], add_special_tokens=False)
            ids = np.array(encoded.ids, self.kind)
            ends = np.cumsum([len(pieces[i].encode()) for i in own])
            stops = (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * self.id_bytes
            packed, start = ids.tobytes(), 0
            for i, stop in zip(own, stops.tolist()):
                found[i] = packed[start:stop]
                start = stop
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of this worker, which keeps what it knows from task to task."""
    return PieceEncoder(tokenizer)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` under ``folder`` in order of ``doc_id`` and return the manifest.

    ``tokenizer`` is a tokenizer's JSON text. Every document ends with
    ``end_id``; a null text is that id alone. Rows of equal ``doc_id`` stay next
    to each other, ordered by text. ``folder`` is a path or uri that all
    executors reach. An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = _encoder(tokenizer)
        end = end_id.to_bytes(encoder.id_bytes, "little")
        ids, lengths, out, files = [], [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                files, root = _file_system(folder)
                files.create_dir(root, recursive=True)
                name = f"part-{part:06d}-{uuid.uuid4().hex}"
                out = files.open_output_stream(f"{root}/{name}.tokens")
            ids += [NULL_ID if x is None else x for x in batch.column(0).to_pylist()]
            for texts in _chunks(x.as_py() for x in batch.column(1)):
                for tokens in encoder.encode(texts):
                    out.write(tokens + end)
                    lengths.append(len(tokens) // encoder.id_bytes + 1)
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        for ending, numbers in (("offsets", offsets), ("docs", np.array(ids, "<i8"))):
            with files.open_output_stream(f"{root}/{name}.{ending}") as f:
                f.write(numbers.tobytes())
        row = {"part": [part], "path": [f"{folder}/{name}"], "n_docs": [len(ids)], "n_tokens": [int(offsets[-1])], "id_bytes": [encoder.id_bytes]}
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, MANIFEST), "manifest")


def _numbers(path: str, kind: str) -> np.ndarray:
    """A file of plain numbers: memory-mapped where the store is a mounted folder, else read."""
    files, inside = _file_system(path)
    if files.type_name == "local":
        return np.memmap(inside, kind, "r") if os.path.getsize(inside) else np.empty(0, kind)
    with files.open_input_file(inside) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _numbers(f"{row['path']}.tokens", f"<u{row['id_bytes']}")
                offsets = _numbers(f"{row['path']}.offsets", "<i8")
                docs = _numbers(f"{row['path']}.docs", "<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64(), mask=docs == NULL_ID), pa.array(offsets[:-1] + row["base"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    parts = max(1, manifest.count())
    return placed.repartition(parts, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def load_tokenizer(path: str | None = None) -> str:
    """JSON text of a tokenizer file; by default the 50k byte-level BPE in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and list them from there."""
    folder = shared_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer or load_tokenizer(), folder))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus as token files: where each document starts, its length and checksum."""
    return tokenized(spark.read.parquet(f"{data_dir}/documents.parquet"))

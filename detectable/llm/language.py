"""Tell a text's language with a bidirectional recurrent network over its bytes.

Two gated recurrent layers read each window of bytes in both directions, and
every byte gets a probability for each language; a document's probabilities are
the mean over all its bytes. The network is small enough to be trained with
numpy by backpropagation through time, on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
#: Texts of one network pass, so that a task holds little besides its input.
ROWS = 512
WINDOW = 64
HIDDEN = 8
#: Labelled documents of a language to train on, and the bytes of each: the bound of the training sample.
TRAIN_DOCS = 150
TRAIN_CHARS = 1024
EPOCHS = 8


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter, which numerals such as ``½`` or ``Ⅷ`` are not."""
    return bool(text) and (text.isalpha() or any(map(str.isalpha, text)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class Direction:
    """One gated recurrent layer. ``table`` has the gates' inputs for each byte value."""

    table: np.ndarray  # 256 x 3 hidden: reset, update, new
    gates: np.ndarray  # hidden x 2 hidden
    new: np.ndarray  # hidden x hidden

    @classmethod
    def random(cls, rng: np.random.Generator, hidden: int) -> Direction:
        draw = lambda *shape: rng.normal(0, hidden**-0.5, shape).astype(np.float32)
        return cls(draw(256, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden))

    def run(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step for bytes ``x`` (steps x rows); ``keep`` gets what backpropagation needs."""
        hidden = self.new.shape[0]
        states = np.empty((*x.shape, hidden), np.float32)
        h = np.zeros((x.shape[1], hidden), np.float32)
        for t in range(len(x)):
            inputs = self.table[x[t]]
            g = h @ self.gates
            g += inputs[:, : 2 * hidden]
            g = _sigmoid(g)
            r, z = g[:, :hidden], g[:, hidden:]
            n = (r * h) @ self.new
            n += inputs[:, 2 * hidden :]
            n *= 2
            n = _sigmoid(n)  # tanh(a) = 2 sigmoid(2 a) - 1
            n *= 2
            n -= 1
            if keep is not None:
                keep.append((h, r, z, n))
            h = np.add(n, z * (h - n), out=states[t])
        return states

    def back(self, x: np.ndarray, keep: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of table, gates and new, from the loss gradient of every state."""
        gates, new = np.zeros_like(self.gates), np.zeros_like(self.new)
        inputs = np.empty((*x.shape, self.table.shape[1]), np.float32)
        later = np.zeros_like(error[0])
        for t in range(len(x) - 1, -1, -1):
            h, r, z, n = keep[t]
            d = error[t] + later
            dn = d * (1 - z) * (1 - n * n)
            dz = d * (h - n) * z * (1 - z)
            drh = dn @ self.new.T
            dr = drh * h * r * (1 - r)
            dg = np.concatenate([dr, dz], 1)
            new += (r * h).T @ dn
            gates += h.T @ dg
            inputs[t] = np.concatenate([dg, dn], 1)
            later = d * z + drh * r + dg @ self.gates.T
        table, flat = np.zeros_like(self.table), x.ravel()
        order = np.argsort(flat, kind="stable")
        seen, first = np.unique(flat[order], return_index=True)
        table[seen] = np.add.reduceat(inputs.reshape(len(flat), -1)[order], first)
        return [table, gates, new]


@dataclass
class LanguageModel:
    labels: list[str]
    ahead: Direction
    behind: Direction
    out: np.ndarray  # 2 hidden x labels
    bias: np.ndarray

    def position_probabilities(self, x: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every byte of ``x`` (steps x rows), and the states behind them."""
        a, b = keep or (None, None)
        states = np.concatenate([self.ahead.run(x, a), self.behind.run(x[::-1], b)[::-1]], 2)
        p = states @ self.out
        p += self.bias
        p -= p.max(2, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(2, keepdims=True)
        return p, states

    def document_probabilities(self, data: np.ndarray, bounds: np.ndarray, rows: int = 2048) -> np.ndarray:
        """Mean label probabilities over the bytes ``data[bounds[i]:bounds[i + 1]]`` of each document."""
        sizes = np.diff(bounds)
        windows = -(-sizes // WINDOW)
        doc = np.repeat(np.arange(len(sizes)), windows)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
        start, stop = bounds[doc] + nth * WINDOW, bounds[doc + 1]
        total = np.zeros((len(sizes), len(self.labels)))
        for i in range(0, len(doc), rows):
            at = start[i : i + rows] + np.arange(WINDOW)[:, None]
            real = at < stop[i : i + rows]
            p, _ = self.position_probabilities(np.where(real, data[np.minimum(at, len(data) - 1)], 32))
            np.add.at(total, doc[i : i + rows], np.einsum("trl,tr->rl", p, real.astype(np.float32)))
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[str], labels: list[str], epochs: int = EPOCHS, seed: int = 5) -> LanguageModel:
    """Fit a network on labelled texts; each byte of a text is an example of its label."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    ahead, behind = Direction.random(rng, HIDDEN), Direction.random(rng, HIDDEN)
    model = LanguageModel(names, ahead, behind, rng.normal(0, 0.3, (2 * HIDDEN, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    windows, truth = [], []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text.encode(), np.uint8)
        for i in range(0, len(data), WINDOW):
            windows.append(np.pad(data[i : i + WINDOW], (0, max(0, i + WINDOW - len(data))), constant_values=32))
            truth.append(names.index(label))
    x, y = np.array(windows).reshape(-1, WINDOW), np.array(truth)
    weights = [ahead.table, ahead.gates, ahead.new, behind.table, behind.gates, behind.new, model.out, model.bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    # The rarer a label, the more its windows count.
    balance = (len(y) / (len(names) * np.maximum(1, np.bincount(y, minlength=len(names))))).astype(np.float32)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            bytes_, keep = x[rows].T, ([], [])
            p, states = model.position_probabilities(bytes_, keep)
            p[:, np.arange(len(rows)), y[rows]] -= 1
            p *= balance[y[rows]][None, :, None] / p[..., 0].size
            error = p @ model.out.T
            grads = [*ahead.back(bytes_, keep[0], error[..., :HIDDEN]), *behind.back(bytes_[::-1], keep[1], error[::-1, :, HIDDEN:])]
            grads += [np.einsum("trh,trl->hl", states, p), p.sum((0, 1))]
            step += 1
            for w, g, m, s in zip(weights, grads, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language_model(labelled: DataFrame, docs_per_label: int = TRAIN_DOCS, chars: int = TRAIN_CHARS) -> LanguageModel | None:
    """Train on a sample of ``labelled`` (``doc_id, text, lang``), chosen by hash.

    About ``docs_per_label`` documents of each language are read, and of each a
    stretch of ``chars`` characters at a hashed place. Rows without language,
    letters or text are ignored; without any left there is no model.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_label / n))])
    drawn = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
    place = F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.greatest(F.lit(1), F.char_length("text") - chars + 1)).cast("int")
    sample = rows.where(drawn).select("doc_id", "lang", F.substring("text", place + 1, F.lit(chars)).alias("text")).collect()
    sample = sorted((r for r in sample if has_letter(r["text"])), key=lambda r: (str(r["doc_id"]), r["text"]))
    return train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def identify_language(docs: DataFrame, model: LanguageModel | None, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its probability, under the given ``names``.

    A text that is null or has no letter, and every text if there is no model,
    is ``und`` with score 0. All columns of ``docs`` are kept, so ``names`` must be new.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            texts = [x if has_letter(x) else "" for x in batch.column(text_at).to_pylist()]
            encoded = [x.encode() for x in texts]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int64)
            found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model and bounds[-1]:
                p = model.document_probabilities(np.frombuffer(b"".join(encoded), np.uint8), bounds)
                known = np.diff(bounds) > 0
                found = [model.labels[k] if ok else UNKNOWN for k, ok in zip(p.argmax(1), known)]
                scores = np.where(known, np.clip(p.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], columns)

    text_at, columns = docs.columns.index("text"), [*docs.columns, *names]
    return docs.mapInArrow(predict, StructType([*docs.schema.fields, StructField(names[0], StringType()), StructField(names[1], DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents, never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_language(docs.select("doc_id", "text"), fit_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

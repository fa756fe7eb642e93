"""Find toxic stretches of text with a linear-chain conditional random field over words.

Labels say only which documents are toxic. So the words that stand almost only
in toxic documents are labelled first, by their beginnings, as many languages
put the offence in a stem. On the labelled words a two-state field is trained:
a word's score is the sum of the weights of its beginnings, and neighbouring
words pull each other along. Forward and backward passes give each word its
probability of being toxic; the likeliest words make the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of a word that have weights, besides the word itself.
BEGINNINGS = (3, 4, 5, 6)
#: Labelled documents of each class to train on, and the characters of each: the bound of the training sample.
TRAIN_DOCS = 2000
TRAIN_CHARS = 16_384
#: A beginning marks toxic words if at least so many of the documents that hold it are toxic.
MIN_PURITY = 0.9
#: Share of the beginnings found that may be there by chance.
MAX_WRONG = 0.05
#: Words in a training example.
WINDOW = 64
STEPS = 120
#: Words whose score a task remembers.
REMEMBERED = 1 << 19


def forms(word: str) -> list[str]:
    """What of a word has a weight; the whole word ends with a mark."""
    word = word.lower()
    return [word + "$", *[word[:n] for n in BEGINNINGS if len(word) >= n]]


@dataclass
class ToxicityModel:
    """Weights of word forms, and log potentials of entering, leaving and staying in a toxic stretch."""

    weights: dict[str, float] = field(default_factory=dict)
    chain: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, -3.0]))

    def word_score(self, word: str) -> float:
        return sum(self.weights.get(form, 0.0) for form in forms(word))


def chain_pass(scores: np.ndarray, bounds: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of being toxic for each word, by the words up to it and by those after it.

    ``scores[bounds[i]:bounds[i + 1]]`` is one sequence. All sequences step
    together, the longest first, so nothing is padded.
    """
    enter, leave, stay = np.exp(chain)
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, longest = bounds[:-1][order], int(sizes.max(initial=0))
    running = np.searchsorted(-sizes[order], -np.arange(longest), side="left")  # sequences longer than t
    own = np.exp(np.clip(scores, -30, 30))
    before, after = np.empty(len(scores)), np.ones(len(scores))
    odds = np.zeros(len(sizes))
    for t, n in enumerate(running):
        at, last = starts[:n] + t, odds[:n]
        odds = before[at] = own[at] * (enter + stay * last) / (1 + leave * last)
    for t in range(longest - 2, -1, -1):
        at = starts[: running[t + 1]] + t
        later = own[at + 1] * after[at + 1]
        after[at] = (leave + stay * later) / (1 + enter * later)
    return before, after


def marginals(scores: np.ndarray, bounds: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Probability of being toxic for each word of each sequence."""
    before, after = chain_pass(scores, bounds, chain)
    odds = before * after
    return odds / (1 + odds)


def chain_gradient(scores: np.ndarray, bounds: np.ndarray, chain: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log likelihood of ``truth`` for word scores and chain potentials."""
    before, after = chain_pass(scores, bounds, chain)
    odds = before * after
    first = np.zeros(len(scores), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    # What stands before a sequence counts as not toxic.
    last, was = np.where(first, 0.0, np.roll(before, 1)), np.where(first, False, np.roll(truth, 1))
    here = np.exp(np.clip(scores, -30, 30)) * after
    enter, leave, stay = np.exp(chain)
    pairs = np.stack([enter * here, leave * last, stay * last * here])
    expected = (pairs / (1 + pairs.sum(0))).sum(1)
    seen = np.array([(~was & truth).sum(), (was & ~truth).sum(), (was & truth).sum()])
    return odds / (1 + odds) - truth, expected - seen


def toxic_forms(doc: np.ndarray, word: np.ndarray, toxic: np.ndarray, forms_of: np.ndarray) -> np.ndarray:
    """Which forms make a word toxic, judged by the documents that hold them.

    Nearly all of these must be toxic, more often than chance explains; of the
    forms found, about one in twenty may be wrong. Copies of a document are no
    further evidence, so a form counts for no more toxic documents than it has
    different words before it.
    """
    n_forms, width = forms_of.max(initial=0) + 1, forms_of.shape[1]

    def different(what: np.ndarray, among: np.ndarray) -> np.ndarray:
        """For each form, how many different values of ``what`` it goes with."""
        pairs = np.unique(np.repeat(what[among], width) * n_forms + forms_of[word[among]].ravel())
        return np.bincount(pairs % n_forms, minlength=n_forms)

    before = np.where(np.diff(doc, prepend=-1) == 0, np.roll(word, 1) + 1, 0)
    in_toxic = toxic[doc]
    bad = np.minimum(different(doc, in_toxic), different(before, in_toxic))
    good = different(doc, ~in_toxic)
    every, usual = np.maximum(bad + good, 1), np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    surprise = bad * log(bad / every / usual) + good * log(good / every / (1 - usual))
    tested = np.flatnonzero(every > 1)
    tested = tested[tested > 0]  # form 0 only fills up
    by_chance = np.where(bad[tested] >= MIN_PURITY * every[tested], np.exp(-surprise[tested]), 1.0)
    order = np.argsort(by_chance)
    passed = np.flatnonzero(by_chance[order] <= MAX_WRONG * np.arange(1, len(order) + 1) / len(order))
    found = np.zeros(n_forms, bool)
    found[tested[order[: passed.max(initial=-1) + 1]]] = True
    return found


def train(texts: list[str], toxic: list[bool], steps: int = STEPS, seed: int = 7) -> ToxicityModel:
    """Fit a field on labelled documents."""
    rng = np.random.default_rng(seed)
    number, form_number, table = {}, {"": 0}, []
    tokens = []
    for text in texts:
        for w in (found := WORD.findall(text)):
            if w not in number:
                number[w] = len(number)
                table.append([form_number.setdefault(f, len(form_number)) for f in forms(w)])
        tokens.append(np.array([number[w] for w in found], np.int64))
    if not table or not any(toxic):
        return ToxicityModel()
    forms_of = np.zeros((len(table), 1 + len(BEGINNINGS)), np.int64)
    for row, ids in zip(forms_of, table):
        row[: len(ids)] = ids
    sizes = np.array([len(x) for x in tokens])
    word, doc = np.concatenate(tokens), np.repeat(np.arange(len(tokens)), sizes)
    toxic = np.array(toxic, bool)
    truth = toxic_forms(doc, word, toxic, forms_of)[forms_of].any(1)[word] & toxic[doc]

    # Examples are windows of a document.
    nth = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.append(np.flatnonzero(nth % WINDOW == 0), len(word))
    weights, chain = np.zeros(len(form_number)), ToxicityModel().chain
    state = [np.zeros_like(x) for x in (weights, weights, chain, chain)]
    batches = [rows for _ in range(steps) for rows in np.array_split(rng.permutation(len(starts) - 1), max(1, len(starts) // 4096))][:steps]
    for step, rows in enumerate(batches, 1):
        lengths = starts[rows + 1] - starts[rows]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(bounds[-1]) + np.repeat(starts[rows] - bounds[:-1], lengths)
        own = forms_of[word[at]]
        error, of_chain = chain_gradient(weights[own].sum(1), bounds, chain, truth[at])
        gradient = np.bincount(own.ravel(), np.repeat(error, own.shape[1]), len(weights))
        gradient[0] = 0
        for x, g, (m, s) in ((weights, gradient / len(rows) + 1e-6 * weights, state[:2]), (chain, of_chain / len(rows), state[2:])):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({f: float(weights[i]) for f, i in form_number.items() if abs(weights[i]) > 0.05}, chain)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, docs_per_class: int = TRAIN_DOCS, chars: int = TRAIN_CHARS) -> ToxicityModel:
    """Train on a sample of the documents that ``labels`` call toxic (1) or not (0), chosen by hash.

    About ``docs_per_class`` of each are read, and of each a stretch of ``chars``
    characters at a hashed place. Rows without text or label are ignored; without
    toxic ones the model finds nothing.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").alias("is_toxic"))
    counts = {r["is_toxic"]: r["count"] for r in known.where("is_toxic in (0, 1)").groupBy("is_toxic").count().collect()}
    if not counts.get(1):
        return ToxicityModel()
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, docs_per_class / n))])
    drawn = F.pmod(F.xxhash64(F.lit(5), "labelled"), F.lit(1_000_000)) < F.element_at(share, F.col("is_toxic")) * 1_000_000
    place = F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.greatest(F.lit(1), F.char_length("text") - chars + 1)).cast("int")
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known.where("is_toxic in (0, 1)").where(drawn)), F.col("doc_id") == F.col("labelled"))
    sample = rows.select("doc_id", "is_toxic", F.substring("text", place + 1, F.lit(chars)).alias("text")).collect()
    sample.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in sample], [r["is_toxic"] == 1 for r in sample])


class _Remembered(dict):
    """Scores of words, worked out when first met."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        score = self[word] = self.model.word_score(word)
        return score


def document_marginals(texts: list[str | None], model: ToxicityModel, scores: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of all words of all texts in a row, and where each text's begin."""
    scores = _Remembered(model) if scores is None else scores
    own, bounds = [], [0]
    for text in texts:
        own.append(np.fromiter(map(scores.__getitem__, WORD.findall(text or "")), np.float64))
        bounds.append(bounds[-1] + len(own[-1]))
    bounds = np.array(bounds)
    return marginals(np.concatenate(own) if own else np.empty(0), bounds, model.chain), bounds


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for every row of ``docs``.

    The score, 0 to 1, is the highest probability of any word of the whole text.
    ``spans`` are the stretches of words that are likelier toxic than not: start
    and end in code points, end exclusive, and the highest probability in it.
    Null texts and texts without words score 0. Other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())])

    def spans(text: str, p: np.ndarray) -> list[dict]:
        out, last = [], -2
        hot = set(np.flatnonzero(p >= 0.5).tolist())
        for i, m in enumerate(WORD.finditer(text) if hot else ()):
            if i in hot:
                if last == i - 1:
                    out[-1] |= {"end": m.end(), "p": max(out[-1]["p"], p[i])}
                else:
                    out.append({"start": m.start(), "end": m.end(), "p": p[i]})
                last = i
        return out

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Remembered(model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            p, bounds = document_marginals(texts, model, known)
            each = [p[a:b] for a, b in zip(bounds, bounds[1:])]
            highest = pa.array([float(x.max(initial=0.0)) for x in each], pa.float64())
            found = pa.array([spans(t or "", x) for t, x in zip(texts, each)], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column(0), highest, found], ["doc_id", "score", "spans"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {ids}, score double, spans array<struct<start:bigint,end:bigint,p:double>>")


def held_out(doc_id: str = "doc_id"):
    """A fixed third of all documents, whose labels are never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    found = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")

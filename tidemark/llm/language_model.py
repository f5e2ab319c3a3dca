"""Masked pseudo-likelihood of documents under a bidirectional window network.

The network hides a word and predicts it from the two words on either side: first its
class, then the word within the class, in steps that each choose one half of the words
left.  Without context a step follows the words' counts in the corpus, and the context shifts
it.  The sum of these conditional log-probabilities scores a document: low per word means
text unlike the corpus.

The counts cover every word of every document.  The network starts from a bounded sample
and is then refined on every word of all documents: every task trains a copy on its share, and
the copies are averaged.  What is gathered grows with the corpus, what the
driver holds does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import hash_words, slices

WORDS = 1 << 14          # hashed vocabulary
CLASSES = 64
SIZE = 16
HIDDEN = 32
SIDES = (-2, -1, 1, 2)
SAMPLE = 400             # documents that the network starts from
PART = 1 << 14           # parameters that travel together
SLICE = 64               # columns multiplied at once
TRAINED = ("embed", "mix", "hidden_bias", "output", "bias", "steps")


@dataclass
class WindowModel:
    """``embed`` has a last row of zeros, for places outside the text.  ``turns`` tells for each
    step towards a word which half it is in (1 or -1; 0 after the last step), and
    ``odds`` the log-odds of that half by count."""

    embed: np.ndarray
    mix: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    steps: np.ndarray
    word_class: np.ndarray
    turns: np.ndarray
    odds: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, name) for name in TRAINED]


def train(docs: DataFrame, seed: int = 0) -> WindowModel:
    """Fit on the texts of ``docs``.  Null and empty texts add nothing; without
    any word, every class is equally likely."""
    counts = np.zeros(WORDS)
    for row in docs.select("text").mapInArrow(_count, "word int, n long") \
            .groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    model = _start(counts, np.random.default_rng(seed))
    sample = docs.where(F.length("text") > 0).select(F.substring("text", 1, 5_000).alias("text")) \
        .orderBy(F.xxhash64("text"), "text").limit(SAMPLE).toArrow()
    if sample.num_rows:
        codes, context = _windows(sample.column("text"))[:2]
        for _ in range(4):
            _descend(model, codes, context, 0.5)
    parts = docs.select("text").mapInArrow(_refine(model), "part int, weight double, sums binary") \
        .repartition("part").mapInArrow(_add, "part int, weight double, sums binary") \
        .orderBy("part").collect()
    if parts and parts[0].weight > 0:
        flat = np.concatenate([np.frombuffer(p.sums) / p.weight for p in parts])
        for w in model.weights():
            w[...] = flat[:w.size].reshape(w.shape)
            flat = flat[w.size:]
    return model


def _codes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(text)
    return (words.hashes >> np.uint64(50)).astype(np.int64) % WORDS, words.first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(WORDS, np.int64)
    for batch in batches:
        for lo, hi in slices(batch.column(0)):
            total += np.bincount(_codes(batch.column(0).slice(lo, hi - lo))[0], minlength=WORDS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])],
                                     ["word", "n"])


def _start(counts: np.ndarray, rng: np.random.Generator) -> WindowModel:
    """Classes hold words of similar frequency and, as far as single words allow,
    equal sums of square-rooted counts."""
    share = np.sqrt(counts + 1)
    order = np.argsort(-counts, kind="stable")
    upto = np.cumsum(share[order])
    word_class = np.empty(WORDS, np.int64)
    word_class[order] = np.minimum((upto - share[order]) / upto[-1] * CLASSES, CLASSES - 1)
    turns, odds = _halves(counts + 1, order, np.searchsorted(word_class[order], np.arange(CLASSES + 1)))
    in_class = np.bincount(word_class, counts + 1, CLASSES)
    embed = rng.normal(0, 0.3, (WORDS + 1, SIZE)).astype(np.float32)
    embed[-1] = 0
    return WindowModel(
        embed, rng.normal(0, 0.2, (len(SIDES) * SIZE, HIDDEN)).astype(np.float32),
        np.zeros(HIDDEN, np.float32), rng.normal(0, 0.1, (HIDDEN, CLASSES)).astype(np.float32),
        np.log(np.maximum(in_class, 1) / max(in_class.sum(), 1)).astype(np.float32),
        np.zeros((HIDDEN, turns.shape[1]), np.float32), word_class, turns, odds)


def _halves(counts: np.ndarray, order: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``turns`` and ``odds`` of every word; class ``c`` holds the words
    ``order[begin[c]:begin[c + 1]]``, and each step halves their number."""
    depth = max(int(np.diff(begin).max()) - 1, 1).bit_length()
    turns, odds = np.zeros((WORDS, depth), np.float32), np.zeros((WORDS, depth), np.float32)
    waiting = [(lo, hi, 0) for lo, hi in zip(begin[:-1], begin[1:])]
    while waiting:
        lo, hi, step = waiting.pop()
        if hi - lo > 1:
            middle = (lo + hi) // 2
            left, right = order[lo:middle], order[middle:hi]
            turns[left, step], turns[right, step] = 1, -1
            odds[order[lo:hi], step] = np.log(counts[left].sum() / counts[right].sum())
            waiting += [(lo, middle, step + 1), (middle, hi, step + 1)]
    return turns, odds


def _windows(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, the words around each, and where each text begins."""
    codes, first = _codes(text)
    context = np.full((len(SIDES), len(codes)), WORDS)
    for around, side in zip(context, SIDES):
        if side < 0:
            around[-side:] = codes[:side]
            edge = first[:-1, None] + np.arange(-side)
        else:
            around[:-side] = codes[side:]
            edge = first[1:, None] - 1 - np.arange(side)
        around[edge[(edge >= 0) & (edge < len(codes))]] = WORDS
    return codes, np.ascontiguousarray(context.T), first


def _columns(x: np.ndarray) -> np.ndarray:
    """The columns of ``x`` as a stack of ``SLICE`` each, or all in one where that leaves some over."""
    width = x.shape[1] if x.shape[1] % SLICE else SLICE
    return x.reshape(len(x), -1, max(width, 1)).transpose(1, 0, 2)


def _times(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``weights @ x`` for small weights and many columns: products that stay in the
    processor's nearest memory take half the time of a single large one."""
    out = np.empty((len(weights), x.shape[1]), np.float32)
    np.matmul(weights, _columns(x), out=_columns(out))
    return out


def _summed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` for many columns, likewise."""
    return (_columns(x) @ _columns(y).transpose(0, 2, 1)).sum(axis=0)


def _heads(model: WindowModel) -> np.ndarray:
    return np.concatenate([model.output, model.steps], axis=1)


def _raw_scores(model: WindowModel, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, hidden values and scores, with a column for each word.  The scores are those of the
    classes, as logarithms of shares of which the largest is 0, and below them what the
    context adds to the log-odds of the steps."""
    inputs = np.take(model.embed, context, axis=0).reshape(len(context), len(SIDES) * SIZE).T
    hidden = _times(model.mix.T, inputs)
    hidden += model.hidden_bias[:, None]
    np.maximum(hidden, 0, out=hidden)
    raw = _times(_heads(model).T, hidden)
    classes = raw[:CLASSES]
    classes += model.bias[:, None]
    classes -= classes.max(axis=0)
    return inputs, hidden, raw


def _class_scores(model: WindowModel, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Likewise, with the log-probabilities of the classes."""
    inputs, hidden, scores = _raw_scores(model, context)
    scores[:CLASSES] -= np.log(np.exp(scores[:CLASSES]).sum(axis=0))
    return inputs, hidden, scores


def _step_scores(model: WindowModel, added: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The turns towards each word; what the context has ``added`` becomes the log-odds of each."""
    turns = np.take(model.turns, codes, axis=0).T
    added += np.take(model.odds, codes, axis=0).T
    added *= turns
    return turns


def _descend(model: WindowModel, codes: np.ndarray, context: np.ndarray, rate: float) -> None:
    """Gradient descent on the classes and steps of ``codes``, 2,048 words at a time.
    ``context`` holds the words around each, as ``_windows`` finds them."""
    reach = max(SIDES)
    for lo in range(0, len(codes), 2048):
        around, words = context[lo:lo + 2048], codes[lo:lo + 2048]
        step = rate / len(words)
        inputs, hidden, errors = _raw_scores(model, around)
        error, missed = errors[:CLASSES], errors[CLASSES:]
        np.exp(error, out=error)
        error *= step / error.sum(axis=0)
        error[model.word_class[words], np.arange(len(words))] -= step
        turns = _step_scores(model, missed, words)
        np.exp(np.minimum(missed, 80, out=missed), out=missed)
        missed += 1
        np.divide(-step * turns, missed, out=missed)
        back = _times(_heads(model), errors)
        back *= hidden > 0
        # An embedding sees few windows of a batch, so it takes longer steps.
        flow = _times(20 * model.mix, back).reshape(len(SIDES), SIZE, len(words))
        heads = hidden @ errors.T
        model.output -= heads[:, :CLASSES]
        model.steps -= heads[:, CLASSES:]
        model.bias -= error.sum(axis=1)
        model.mix -= _summed(back, inputs).T
        model.hidden_bias -= back.sum(axis=1)
        outside, sides = np.nonzero(around == WORDS)
        flow[sides, :, outside] = 0
        # A word stands in the windows of its neighbours: what they ask of it is added up first.
        moves = np.zeros((SIZE, len(words) + 2 * reach), np.float32)
        for side, part in zip(SIDES, flow):
            moves[:, reach + side:reach + side + len(words)] += part
        first, stop = max(lo - reach, 0), min(lo + len(words) + reach, len(codes))
        moves = moves[:, first - lo + reach:stop - lo + reach].T
        # Single numbers are subtracted several times faster than rows.
        places = codes[first:stop, None] * SIZE + np.arange(SIZE)
        np.subtract.at(model.embed.reshape(-1), places.reshape(-1), moves.reshape(-1))


def _log_probs(model: WindowModel, codes: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The log-probability of each word given those around it."""
    each = np.empty(len(codes))
    for at in range(0, len(codes), 2048):
        words = codes[at:at + 2048]
        _, _, scores = _class_scores(model, context[at:at + 2048])
        sure = scores[CLASSES:]
        turns = _step_scores(model, sure, words)
        missed = np.log(1 + np.exp(-np.abs(sure))) - np.minimum(sure, 0)
        each[at:at + 2048] = scores[model.word_class[words], np.arange(len(words))] \
            - (missed * np.abs(turns)).sum(axis=0)
    return each


def _refine(model: WindowModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in TRAINED:
            setattr(model, w, getattr(model, w).copy())
        seen = 0
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                codes, context, _ = _windows(batch.column(0).slice(lo, hi - lo))
                _descend(model, codes, context, 0.2)
                seen += len(codes)
        flat = np.concatenate([w.ravel() for w in model.weights()])
        for part, lo in enumerate(range(0, len(flat), PART)):
            yield _part(part, seen, flat[lo:lo + PART])
    return run


def _part(part: int, weight: float, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([weight], pa.float64()),
         pa.array([sums.tobytes()], pa.binary())], ["part", "weight", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the copies of each part, times their words, as they stream by."""
    totals: dict[int, tuple[float, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            weight, sums = totals.get(row["part"], (0.0, 0.0))
            copy = np.frombuffer(row["sums"], np.float32).astype(float)
            totals[row["part"]] = (weight + row["weight"], sums + row["weight"] * copy)
    for part, (weight, sums) in totals.items():
        yield _part(part, weight, sums)


def score(docs: DataFrame, model: WindowModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_prob`` (natural logarithm, summed over all
    words) and ``mean_log_prob`` for every row of ``docs (doc_id, text)``.  A null text or one
    without words has 0 and a null mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1), 1 << 20):
                part = batch.slice(lo, hi - lo)
                codes, context, first = _windows(part.column(1))
                upto = np.concatenate([[0.0], np.cumsum(_log_probs(model, codes, context))])
                total, n = upto[first[1:]] - upto[first[:-1]], np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(total),
                     pa.array(total / np.maximum(n, 1), mask=n == 0)],
                    ["doc_id", "n_words", "log_prob", "mean_log_prob"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, log_prob double, mean_log_prob double")

"""Toxicity scores from a small convolutional network over hashed words.

A word's vector is the sum of the embeddings of its hash and of the hashes of
its first few letters, so words that share a stem are alike.  Filters of several
widths slide over the words, each keeps its highest answer, and a logistic layer
weighs them.  Thresholds differ by language: the language is guessed from the
words themselves, and scores are shifted so that one threshold serves all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import hash_words, slices
from tidemark.session import stored

TOXIC = 2_000            # labelled texts of each kind that the network is fitted on
CLEAN = 3_500
LONGEST = 6_000          # characters of a text that the network is fitted on
THRESHOLD = 0.7
UNKNOWN = 0.01           # score of every text where only one label is known
SLICE = 1 << 19          # bytes of text hashed and scored at once
BUCKETS = 1 << 15
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 16
PREFIXES = (4, 5, 6, 7, 9)
STEPS = 800              # batches of 48 texts that it is fitted on, at least one pass
HIDDEN = 0.5             # share of a word's features left out while fitting


@dataclass
class ToxicityModel:
    """``embed`` has a last row of zeros, for places after the end of a text."""

    embed: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    languages: np.ndarray
    shift: np.ndarray


def train(docs: DataFrame, labels: DataFrame, seed: int = 0) -> ToxicityModel:
    """Fit on the texts of ``docs (doc_id, text, lang)`` that ``labels (doc_id,
    toxic)`` marks.

    A fifth of the different labelled texts, by hash, sets the thresholds: all of them, of any
    length, which tasks score whole, like all others.  The network is fitted on at most ``TOXIC``
    other texts labelled 1 and ``CLEAN`` labelled 0, of at most ``LONGEST`` characters.  Rows with a null id, text or label are
    passed over.  If a label is missing altogether, every text gets the score ``UNKNOWN``.
    """
    docs = docs.select("doc_id", "text", "lang").withColumn("hash", F.xxhash64("text"))
    held = F.pmod("hash", F.lit(5)) == 0
    usable = docs.where("text is not null").select("doc_id", "hash", held.alias("held"),
                                                   (F.length("text") <= LONGEST).alias("short")) \
        .join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int")), "doc_id") \
        .where("held or short").groupBy("toxic", "hash", "held").agg(F.min("doc_id").alias("doc_id"))
    usable = usable.select("doc_id", "hash", "toxic", "held")
    fitted = [usable.where((F.col("toxic") == toxic) & ~F.col("held")).orderBy("hash").limit(most)
              for toxic, most in ((1, TOXIC), (0, CLEAN))]
    chosen = stored(usable.where("held").union(fitted[0]).union(fitted[1]), "labelled")
    texts = stored(docs.join(chosen, ["doc_id", "hash"]).groupBy("hash", "toxic", "held")
                   .agg(F.min("text").alias("text"), F.min("lang").alias("lang")), "labelled-texts")
    sample = texts.where("not held").orderBy("hash", "toxic").limit(TOXIC + CLEAN).toArrow()
    rng = np.random.default_rng(seed)
    model = _fresh(rng)
    toxic = sample.column("toxic").to_numpy().astype(np.float32)
    if len(set(toxic.tolist())) < 2:
        model.output[:] = 0
        model.shift = np.full(1, _logit(THRESHOLD) - _logit(UNKNOWN))
        return model
    codes, first = _sample_features(sample.column("text").combine_chunks())
    model.languages = _language_table(codes[:, 0], first, np.array(sample.column("lang").to_pylist(), dtype=object))
    _fit(model, codes, first, toxic, np.arange(len(toxic)), rng)
    del codes, sample
    # However many texts there are, their answers to three places are few.
    judged = _judged(texts.select("toxic", "held", "text"), model) \
        .groupBy("guessed", F.round("raw", 3).alias("raw"), "held") \
        .agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("texts")).toPandas()
    _calibrate(model, *(judged[c].to_numpy() for c in ("guessed", "raw", "toxic", "texts", "held")))
    return model


def _logit(chance: float) -> float:
    return float(np.log(chance / (1 - chance)))


def _judged(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """The guessed language and raw answer for each text in place of it."""
    schema = texts.select("toxic", "held").schema.add("guessed", "integer").add("raw", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(2), SLICE):
                part = batch.slice(lo, hi - lo)
                guessed, raw = _answers(model, *_features(part.column(2)))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(guessed.astype(np.int32)),
                                                  pa.array(raw.astype(float))], schema.names)
    return texts.mapInArrow(run, schema)


def _features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(text, PREFIXES)
    codes = np.column_stack([words.hashes, words.prefixes])
    return ((codes >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int32), words.first


def _sample_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for many texts, hashed a slice at a time, so that only the result is held whole."""
    parts = [_features(text.slice(lo, hi - lo)) for lo, hi in slices(text, SLICE)]
    lengths = np.concatenate([np.diff(first) for _, first in parts])
    return np.concatenate([codes for codes, _ in parts]), np.concatenate([[0], np.cumsum(lengths)])


def _fresh(rng: np.random.Generator) -> ToxicityModel:
    embed = rng.normal(0, 0.02, (BUCKETS + 1, SIZE)).astype(np.float32)
    embed[-1] = 0
    filters = [rng.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    total = FILTERS * len(WIDTHS)
    return ToxicityModel(embed, filters, np.zeros(total, np.float32),
                         np.append(rng.normal(0, 0.3, total), 0).astype(np.float32),
                         np.zeros((BUCKETS, 1), np.float32), np.zeros(1))


def _language_table(words: np.ndarray, first: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """How much each hashed word speaks for each language of the sample."""
    names = sorted({x for x in lang if x is not None}) or [None]
    owner = np.repeat(np.arange(len(lang)), np.diff(first))
    counts = np.stack([np.bincount(words[(lang == name)[owner]], minlength=BUCKETS)
                       for name in names], axis=1) + 0.1
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _fit(model: ToxicityModel, codes: np.ndarray, first: np.ndarray, labels: np.ndarray,
         rows: np.ndarray, rng: np.random.Generator) -> None:
    """Adam on the logistic loss.  Batches hold texts of similar length; only
    the places that won a filter's maximum pass a gradient on."""
    params = [model.embed, *model.filters, model.bias, model.output]
    first_moment = [np.zeros_like(p) for p in params]
    second_moment = [np.zeros_like(p) for p in params]
    lengths = np.diff(first)
    rows = rows[np.argsort(lengths[rows], kind="stable")]
    batches = [rows[i:i + 48] for i in range(0, len(rows), 48)]
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    pad = max(WIDTHS) - 1
    step = 0
    for _ in range(-(-STEPS // len(batches))):
        for b in rng.permutation(len(batches)):
            docs = batches[b]
            longest = max(1, int(lengths[docs].max()))
            place = np.arange(longest + pad)
            token = np.where(place < lengths[docs][:, None], first[docs][:, None] + place, -1)
            ids = np.where(token[..., None] >= 0, codes[token], BUCKETS)
            # Hidden at random, features learn to do without each other.
            ids[rng.random(ids.shape) < HIDDEN] = BUCKETS
            vectors = model.embed[ids].sum(axis=2)
            tops, peaks = [], []
            for w in model.filters:
                answer = sum(vectors[:, i:i + longest] @ w[i] for i in range(len(w)))
                peaks.append(answer.argmax(axis=1))
                tops.append(np.take_along_axis(answer, peaks[-1][:, None], 1)[:, 0])
            raw = np.concatenate(tops, axis=1) + model.bias
            pooled = np.maximum(raw, 0)
            chance = 1 / (1 + np.exp(-(pooled @ model.output[:-1] + model.output[-1])))
            error = ((chance - labels[docs]) * weight[docs] / len(docs)).astype(np.float32)
            back = error[:, None] * model.output[:-1] * (raw > 0)
            grads = [np.zeros_like(p) for p in params]
            grads[-1][:-1], grads[-1][-1] = error @ pooled, error.sum()
            grads[-2][:] = back.sum(axis=0)
            one = np.arange(len(docs))[:, None]
            for k, w in enumerate(model.filters):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(w)):
                    at = peaks[k] + i
                    grads[1 + k][i] = np.einsum("dfs,df->sf", vectors[one, at], part)
                    flow = part[..., None] * w[i].T
                    np.add.at(grads[0], ids[one, at].reshape(-1),
                              np.repeat(flow.reshape(-1, SIZE), ids.shape[2], axis=0))
            grads[0][-1] = 0
            step += 1
            for p, g, m, v in zip(params, grads, first_moment, second_moment):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _answers(model: ToxicityModel, codes: np.ndarray, first: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """The guessed language and the raw answer for each text."""
    texts, pad = len(first) - 1, max(WIDTHS) - 1
    spaced = np.full((len(codes) + texts * (pad + 1), codes.shape[1]), BUCKETS)
    owner = np.repeat(np.arange(texts), np.diff(first))
    spaced[np.arange(len(codes)) + owner * (pad + 1)] = codes
    begin = first[:-1] + np.arange(texts) * (pad + 1)
    vectors = np.zeros((len(spaced) + pad, SIZE), np.float32)
    for i in range(codes.shape[1]):
        vectors[:len(spaced)] += model.embed[spaced[:, i]]
    tops = []
    if texts:
        for w in model.filters:
            answer = sum(vectors[i:i + len(spaced)] @ w[i] for i in range(len(w)))
            tops.append(np.maximum.reduceat(answer, begin, axis=0))
    pooled = np.maximum(np.concatenate(tops, axis=1) + model.bias, 0) if texts else \
        np.zeros((0, len(model.bias)))
    votes = np.zeros((texts, model.languages.shape[1]))
    if model.languages.shape[1] > 1:
        for i in range(votes.shape[1]):
            votes[:, i] = np.bincount(owner, model.languages[codes[:, 0], i], texts)
    return votes.argmax(axis=1), pooled @ model.output[:-1] + model.output[-1]


def _calibrate(model: ToxicityModel, guessed: np.ndarray, raw: np.ndarray, toxic: np.ndarray,
               texts: np.ndarray, fold: np.ndarray) -> None:
    """Per language, the threshold with the best F1 on texts that the network was
    not fitted on; a language with few toxic ones takes that of all.  ``toxic`` of the
    ``texts`` with an answer are labelled 1."""
    def best(rows: np.ndarray) -> float:
        falling, level = np.unique(-raw[rows], return_inverse=True)
        hits = np.cumsum(np.bincount(level, toxic[rows]))
        f1 = 2 * hits / (np.cumsum(np.bincount(level, texts[rows])) + hits[-1])
        i = int(f1.argmax())
        below = falling[i + 1] if i + 1 < len(falling) else falling[i] + 1
        return -float(falling[i] + below) / 2

    rows = np.flatnonzero(fold) if toxic[fold].sum() >= 5 else np.arange(len(raw))
    model.shift = np.full(model.languages.shape[1], best(rows))
    for i in range(len(model.shift)):
        own = rows[guessed[rows] == i]
        if toxic[own].sum() >= 20:
            model.shift[i] = best(own)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from
    ``THRESHOLD`` on) in place of the text.  The whole text counts; null and
    empty texts get the score of no words."""
    names = [f for f in docs.columns if f not in ("text", "score", "predicted")]
    schema = docs.select(names).schema.add("score", "double").add("predicted", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(len(names))
            for lo, hi in slices(text, SLICE):
                guessed, raw = _answers(model, *_features(text.slice(lo, hi - lo)))
                shifted = raw - model.shift[guessed] + _logit(THRESHOLD)
                chance = 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(lo, hi - lo).columns[:-1], pa.array(chance, pa.float64()),
                     pa.array((chance >= THRESHOLD).astype(np.int32))], schema.names)
    return docs.select(*names, "text").mapInArrow(run, schema)

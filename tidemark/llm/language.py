"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a bounded sample of labelled
text.  A document is then parsed greedily into the longest phrases that occur
in a language's sample: text of the same language falls into few long phrases,
foreign text into many short ones.  The language that needs the fewest phrases,
normalised by the logarithm of its sample size, wins.  Phrases that are common
in the sample weigh a little less than rare ones, which settles short texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import slices

SAMPLE_CHARS = 24_000      # labelled text per language
PIECE_CHARS = 600          # taken from one labelled document
BLOCK = 512                # characters parsed side by side; a block ends a phrase
UNKNOWN = "und"
LANES = 16_384
CLASSES = 250              # distinct letters told apart


@dataclass
class LanguageModel:
    """Dense automata over a shared alphabet.  ``step[base[l] + s, c]`` is the
    state that language ``l`` reaches from ``s`` by character ``c``, 0 if none.
    Character 0 separates words, 1 is a letter that no sample holds."""

    languages: list[str]
    alphabet: str
    step: np.ndarray
    base: np.ndarray
    rarity: np.ndarray
    bits: np.ndarray


def train(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit on ``labelled (text, lang)``; rows with a null in either are passed
    over.  Each language gives at most ``sample_chars`` characters, in pieces of
    ``PIECE_CHARS`` from different texts chosen by hash.  Rows without labels give a model that names
    every text ``und``."""
    piece = F.trim(F.substring("text", 1, PIECE_CHARS))
    pieces = labelled.where("lang is not null and text is not null") \
        .select("lang", piece.alias("piece")).where(F.length("piece") > 0) \
        .withColumn("hash", F.xxhash64("piece"))
    chosen = pieces.select("lang", "hash").distinct() \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))) \
        .where(F.col("rank") <= 2 * sample_chars // PIECE_CHARS)
    rows = pieces.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "rank") \
        .agg(F.min("piece").alias("piece")).orderBy("lang", "rank").collect()
    samples: dict[str, str] = {}
    for row in rows:
        text = samples.get(row.lang, "")
        if len(text) < sample_chars:
            samples[row.lang] = text + " " + _plain(row.piece)
    samples = {lang: " ".join(text.split()) for lang, text in samples.items()}
    samples = {lang: f" {text} " for lang, text in sorted(samples.items()) if text}
    alphabet = "".join(sorted(set("".join(samples.values())) - {" "}))
    codes = {" ": 0} | {c: _letter_class(i) for i, c in enumerate(alphabet)}
    tables, rarity, bits = [], [], []
    for text in samples.values():
        step, seen = _automaton([codes[c] for c in text],
                                min(len(alphabet), CLASSES) + 2)
        tables.append(step)
        rarity.append(np.log2(len(text) / np.maximum(seen, 1)).astype(np.float32))
        bits.append(np.log2(len(text)))
    base = np.concatenate([[0], np.cumsum([len(t) for t in tables])]).astype(np.int64)
    if not tables:
        return LanguageModel([], "", np.zeros((1, 2), np.int32), base, np.zeros(1), np.zeros(0))
    return LanguageModel(list(samples), alphabet, np.concatenate(tables), base[:-1],
                         np.concatenate(rarity), np.array(bits))


def _letter_class(i: int) -> int:
    """The character number of letter ``i`` of the alphabet.  Scripts of many
    letters share numbers, which bounds the automata."""
    return i % CLASSES + 2


def _plain(text: str) -> str:
    return "".join(c if c.isalpha() else " " for c in text.lower())


def _automaton(text: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix automaton of ``text`` as a dense table, state 1 being the
    start, and how often each state's phrases occur."""
    edges: list[dict[int, int]] = [{}, {}]
    link, length, seen = [0, 0], [0, 0], [0, 0]
    last = 1
    for c in text:
        new = len(edges)
        edges.append({})
        link.append(1)
        length.append(length[last] + 1)
        seen.append(1)
        at = last
        while at and c not in edges[at]:
            edges[at][c] = new
            at = link[at]
        if at:
            to = edges[at][c]
            if length[to] != length[at] + 1:
                split = len(edges)
                edges.append(dict(edges[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                seen.append(0)
                link[to] = split
                while at and edges[at].get(c) == to:
                    edges[at][c] = split
                    at = link[at]
                to = split
            link[new] = to
        last = new
    for state in sorted(range(2, len(edges)), key=length.__getitem__, reverse=True):
        seen[link[state]] += seen[state]
    table = np.zeros((len(edges), width), np.int32)
    for state, out in enumerate(edges):
        for c, to in out.items():
            table[state, c] = to
    return table, np.array(seen)


def identify(docs: DataFrame, model: LanguageModel,
             added: tuple[str, str, str] = ("lang_pred", "score", "phrase_chars")) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``phrase_chars`` appended under
    the names ``added``; they replace columns of those names.

    ``score``, from 0 to 1, is the margin of the winner over the runner-up;
    ``phrase_chars`` is the mean length of the winner's phrases, which is low
    for text in none of the languages.  Texts that are null or hold no letter
    get ``und`` and 0.  Equal costs go to the language first in code-point order.
    """
    names = [c for c in docs.columns if c not in added]
    schema = docs.select(names).schema.add(added[0], "string").add(added[1], "double") \
        .add(added[2], "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _classes(model.alphabet)
        for batch in batches:
            text = batch.column(names.index("text"))
            for lo, hi in slices(text, 2 << 20):
                part = batch.slice(lo, hi - lo)
                best, score, chars = _parse(part.column(names.index("text")).to_pylist(),
                                            model, classes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([model.languages[i] if i >= 0 else UNKNOWN
                                              for i in best], pa.string()),
                     pa.array(score), pa.array(chars)], schema.names)
    return docs.select(names).mapInArrow(run, schema)


def _classes(alphabet: str) -> np.ndarray:
    """The character number of every code point."""
    table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    for i, c in enumerate(alphabet):
        for form in (c, c.upper()):
            if len(form) == 1:
                table[ord(form)] = _letter_class(i)
    return table


def _parse(texts: list[str | None], model: LanguageModel, classes: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language (-1 for none), margin and mean phrase length per text."""
    lengths = np.array([len(t or "") for t in texts]) + 1
    points = np.frombuffer(" ".join(t or "" for t in texts).encode("utf-32-le", "replace") + b" \0\0\0",
                           np.uint32)
    codes = classes[points]
    owner = np.repeat(np.arange(len(texts)), lengths)
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0                     # one separator after each word
    codes, owner = codes[keep], owner[keep]
    letters = np.bincount(owner, codes > 0, len(texts))
    sizes = np.bincount(owner, minlength=len(texts))
    cost, phrases = np.zeros((len(model.languages), len(texts))), \
        np.zeros((len(model.languages), len(texts)))
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    blocks = -(-sizes // BLOCK)
    doc = np.repeat(np.arange(len(texts)), blocks)
    inner = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = first[doc] + inner * BLOCK
    stop = np.minimum(start + BLOCK, (first + sizes)[doc])
    order = np.argsort(start - stop, kind="stable")           # longest blocks first
    width = model.step.shape[1]
    flat = model.step.ravel()
    for lo in range(0, len(order), LANES):
        lanes = order[lo:lo + LANES]
        long = (stop - start)[lanes]
        for lang in range(len(model.languages)):
            row = int(model.base[lang]) * width
            rarity = model.rarity[model.base[lang]:]
            state = np.ones(len(lanes), np.int64)
            spent = np.zeros(len(lanes))
            count = np.zeros(len(lanes))
            # Each text begins at a word, as if a separator came before it.
            opening = flat[row + width] if inner.size else 0
            state[inner[lanes] == 0] = opening or 1
            active = len(lanes)
            for i in range(int(long[0])):
                while long[active - 1] <= i:
                    active -= 1
                now, c = state[:active], codes[start[lanes[:active]] + i]
                to = flat[row + now * width + c]
                ended = np.flatnonzero(to == 0)
                if len(ended):
                    spent[ended] += rarity[now[ended]]
                    count[ended] += 1
                    again = flat[row + width + c[ended].astype(np.int64)]
                    to[ended] = np.where(again == 0, 1, again)
                state[:active] = to
            spent += rarity[state]
            count += 1
            phrases[lang] += np.bincount(doc[lanes], count, len(texts))
            cost[lang] += np.bincount(doc[lanes], model.bits[lang] * count + 0.5 * spent,
                                      len(texts))
    none = letters == 0
    if not len(model.languages):
        return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
    best = np.argmin(cost, axis=0)
    ranked = np.sort(cost, axis=0)
    second = ranked[1] if len(ranked) > 1 else 2 * ranked[0]
    score = np.where(none, 0.0, 1 - ranked[0] / np.maximum(second, 1e-9))
    chars = np.where(none, 0.0, sizes / np.maximum(phrases[best, np.arange(len(texts))], 1))
    return np.where(none, -1, best), np.clip(score, 0, 1), chars

"""Passages that repeat themselves: words that come back at a fixed distance.

A *run* is a stretch of consecutive words in which words ``period`` apart are
identical, for the smallest such period, that no neighbouring word extends.  It
holds at least two periods and ``shortest`` words.

Most text has no run, and most words of a text that has one lie outside it.  Every
word of a run comes again within it, in a phrase of several words that comes again
too.  A word for which that isn't so in its segment of the text therefore ends
runs, and splits the segment.  Words that were frequent in the whole may be rare in
a part, so parts are split again until nothing changes.  Only what is left is
compared with itself at every distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.words import mix

SHORTEST = 12
FIELDS = ["start", "length", "period"]


def find_runs(docs: DataFrame, keys: list[str], text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``keys``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space and compared exactly.  ``runs`` are
    sorted by ``start`` (a word number from 0), then ``period``.  ``collapsed`` is
    the text without the words that any run holds after its first period, with one
    space between words.  A text that is null or has no word has no runs and
    collapses to an empty one.  Rows are handled one by one, so repeated and null
    keys don't matter, and other columns of ``docs`` are ignored.
    """
    if shortest < 2:
        raise ValueError("a run has at least two words")
    run = T.StructType([T.StructField(f, T.LongType()) for f in FIELDS])
    schema = docs.select(*keys).schema.add("n_words", "long").add("runs", T.ArrayType(run)) \
        .add("collapsed", "string")
    return docs.select(*keys, docs[text].alias("_text")).mapInArrow(_collapse(shortest), schema)


def _collapse(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([(f, pa.int64()) for f in FIELDS]))
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column(batch.num_columns - 1):
                words = (text.as_py() or "").encode().split()
                runs = text_runs(words, shortest)
                counts.append(len(words))
                found.append([dict(zip(FIELDS, r)) for r in runs])
                texts.append(b" ".join(_without(words, runs)).decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(found, run_type),
                 pa.array(texts, pa.string())],
                [*batch.schema.names[:-1], "n_words", "runs", "collapsed"])
    return run


def _without(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def text_runs(words: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a list of words."""
    if len(words) < shortest:
        return []
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    # Words that match at the distance of the period follow each other at least so often.
    phrase = (shortest + 1) // 2
    found = [(a + start, length, period) for a, b in _segments(ids, shortest, phrase)
             for start, length, period in _scan(ids[a:b], shortest, phrase)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def _phrases(ids: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each place on."""
    last = len(ids) - n + 1
    total = np.zeros(last, np.uint64)
    for i in range(n):
        total = mix(total + ids[i:i + last].astype(np.uint64) + np.uint64(1))
    return total


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _segments(ids: np.ndarray, shortest: int, phrase: int) -> Iterator[tuple[int, int]]:
    """The parts of a text in which every word is frequent enough for a run."""
    waiting = [(0, len(ids))]
    while waiting:
        a, b = waiting.pop()
        if b - a < shortest:
            continue
        frequent = _repeated(ids[a:b])
        if frequent.all():
            again = np.flatnonzero(_repeated(_phrases(ids[a:b], phrase)))
            steps = np.zeros(b - a + 1, np.int64)
            np.add.at(steps, again, 1)
            np.add.at(steps, again + phrase, -1)
            frequent = np.cumsum(steps[:-1]) > 0
        if frequent.all():
            yield a, b
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], frequent, [False]]).astype(np.int8)))
        waiting += [(a + int(x), a + int(y)) for x, y in edges.reshape(-1, 2)]


def _scan(ids: np.ndarray, shortest: int, phrase: int) -> list[tuple[int, int, int]]:
    """The runs of one segment, by rising period.

    Where words match at a distance, they do so for as many words as the distance,
    and at least ``phrase``.  Comparing phrases at places that are less than that
    apart thus shows which distances to look at in full.
    """
    n, found = len(ids), []
    phrases = _phrases(ids, phrase)
    for lag in range(1, n // 2 + 1):
        step = max(1, lag - phrase + 1)
        places = np.arange(0, len(phrases) - lag, step)
        places = places[phrases[places] == phrases[places + lag]]
        for start, length, period in found:
            # A run of a larger period overlaps this one by less than both periods.
            inside = (places >= start + lag + period) & (places < start + length - lag - period)
            places = places[~inside]
            if start == 0 and length == n:
                return found
        if not len(places):
            continue
        same = np.concatenate([[False], ids[lag:] == ids[:-lag], [False]]).astype(np.int8)
        for a, b in np.flatnonzero(np.diff(same)).reshape(-1, 2):
            length = int(b - a) + lag
            if length >= max(shortest, 2 * lag) and \
                    not any(s <= a and a + length <= s + size for s, size, _ in found):
                found.append((int(a), length, lag))
    return found

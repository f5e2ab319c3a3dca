"""Token ids packed into rows of one context length.

Documents are tokenized and packed where they are read, without a shuffle.  A
task gathers a bounded number of tokens, cuts documents longer than a row into
pieces, and places the pieces from the longest to the shortest, each into the
row that it fills best.  A segment tree over the free lengths finds that row in
logarithmic time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

GATHERED = 4_000_000        # tokens packed together
# How text is cut before byte pairs are merged: contractions, letters, digits,
# other characters, white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SCHEMA = ("row_id long, n_tokens int, ids binary, positions binary, segments array<int>, "
          "doc_ids array<long>, doc_starts array<long>")


def default_vocabulary() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Ranks of a byte-pair vocabulary: lines of a base64 token and its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pack_documents(docs: DataFrame, vocabulary: str, context: int = 2048) -> DataFrame:
    """Rows of at most ``context`` token ids from ``docs (doc_id, text)``.

    ``ids`` and ``positions`` are little-endian ``uint16`` (``uint32`` if the
    vocabulary or context needs it); positions start again at 0 with every segment.
    ``segments`` holds the cumulative segment lengths, from 0 to ``n_tokens``;
    ``doc_ids`` and ``doc_starts`` say which document each segment is from and at
    which of its tokens it begins.  Every document ends with one token more than
    the vocabulary has, the end of text; a null or empty text is that token
    alone.  Joining a document's segments by their starts gives all its ids.
    Unfilled space at a row's end isn't stored.  ``row_id`` is unique.
    """
    ranks = read_vocabulary(vocabulary)
    end = max(ranks.values(), default=-1) + 1
    ids_type = np.dtype("<u2" if end < 65_536 and context <= 65_536 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encode = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                                   special_tokens={}).encode_ordinary
        row_id = TaskContext.get().partitionId() << 40
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(end)
                ids = np.array(ids, dtype=ids_type)
                pieces += [(doc_id, at, ids[at:at + context])
                           for at in range(0, len(ids), context)]
                held += len(ids)
                if held >= GATHERED:
                    rows = pack([len(p[2]) for p in pieces], context)
                    yield from _batches(rows, pieces, row_id)
                    row_id += len(rows)
                    pieces, held = [], 0
        yield from _batches(pack([len(p[2]) for p in pieces], context), pieces, row_id)
    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit-decreasing packing: the indices of ``lengths`` in each row.

    The tree's leaves are free lengths from 0 to ``capacity``; a node is true if
    a row with a free length below it exists.
    """
    size = 1 << capacity.bit_length()
    tree = bytearray(2 * size)
    open_rows: list[list[int]] = [[] for _ in range(capacity + 1)]
    rows: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        node = size + lengths[i]
        while node and not tree[node]:
            # Step to the next subtree on the right; past the last one nothing fits.
            while node & 1:
                node >>= 1
            node += node > 0
        if node:
            while node < size:
                node = 2 * node + (not tree[2 * node])
            free = node - size
            row = open_rows[free].pop()
            if not open_rows[free]:
                while node and not (node < size and (tree[2 * node] or tree[2 * node + 1])):
                    tree[node] = 0
                    node >>= 1
        else:
            free, row = capacity, len(rows)
            rows.append([])
        rows[row].append(i)
        free -= lengths[i]
        open_rows[free].append(row)
        node = size + free
        while node and not tree[node]:
            tree[node] = 1
            node >>= 1
    return rows


def _batches(rows: list[list[int]], pieces: list, row_id: int) -> Iterator[pa.RecordBatch]:
    for lo in range(0, len(rows), 1000):
        part = rows[lo:lo + 1000]
        chosen = [[pieces[i] for i in row] for row in part]
        lengths = [[len(p[2]) for p in row] for row in chosen]
        yield pa.RecordBatch.from_arrays([
            pa.array(range(row_id + lo, row_id + lo + len(part)), pa.int64()),
            pa.array([sum(n) for n in lengths], pa.int32()),
            pa.array([b"".join(p[2].tobytes() for p in row) for row in chosen], pa.binary()),
            pa.array([b"".join(np.arange(len(p[2]), dtype=p[2].dtype).tobytes() for p in row)
                      for row in chosen], pa.binary()),
            pa.array([np.concatenate([[0], np.cumsum(n)]).astype(np.int32) for n in lengths],
                     pa.list_(pa.int32())),
            pa.array([[p[0] for p in row] for row in chosen], pa.list_(pa.int64())),
            pa.array([[p[1] for p in row] for row in chosen], pa.list_(pa.int64()))],
            ["row_id", "n_tokens", "ids", "positions", "segments", "doc_ids", "doc_starts"])

"""Near-duplicate documents by fingerprints in Burkhard-Keller trees.

A fingerprint has a bit set where over half of the document's phrases have it set in
their hash, so documents that share most phrases have fingerprints that differ in few
bits.  A node of a tree keeps its other fingerprints in one child for each number of
bits in which they differ from it.  A search within a radius follows only the children
whose number lies within that radius of its own distance to the node.

One tree over all fingerprints would have to visit a large part of them in every search.
Fingerprints are therefore dealt to shards that agree in some bits, chosen so that any
two within the radius meet in a shard, each with a tree of its own.  The tree of a
crowded shard is copied to all tasks that search a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.store import join_groups
from tidemark.session import stored

BITS = 64
SEED = 42
SHARD = 4096             # fingerprints that a shard should hold on average
PART = 16_384            # more than these are searched in parts
LEAF = 32                # fingerprints that are compared without a tree
HASHES = 1 << 16         # phrases counted at once


def near_duplicates(docs: DataFrame, keys: list[str], text: str = "text", phrase: int = 4,
                    radius: int = 4) -> DataFrame:
    """``keys``, ``fingerprint`` (a long) and ``component_id`` for every row of
    ``docs``; ``keys`` starts with the id that names components.

    Fingerprints of at most ``radius`` differing bits are linked.  A component is what
    links connect, named by its smallest id.  Phrases are ``phrase`` words in a row,
    repeats included, with ``A``-``Z`` as lower case; a text of fewer words is one.  A text that
    is null or has no word has fingerprint 0, which is linked like any other.  Rows without an id
    are linked too; a component without any id has a null name.  Further columns are ignored.
    """
    name = keys[0]
    schema = docs.select(*keys).schema.add("fingerprint", "long")
    prints = stored(docs.select(*keys, docs[text].alias("_text")).mapInArrow(_fingerprints(phrase), schema),
                    "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min(name).alias("first"),
                                                      F.count("*").alias("copies")), "groups")
    component = connected_components(near_fingerprints(groups, radius)) \
        .withColumnRenamed("id", "fingerprint")
    linked = groups.join(component, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    names = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(linked.join(names, "component").select("fingerprint", "copies", "component_id"), "named")
    return join_groups(prints, named, ["fingerprint"], "copies").select(*keys, "fingerprint", "component_id")


def _fingerprints(phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", phrase) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.array(found, np.uint64).view(np.int64))],
                [*batch.schema.names[:-1], "fingerprint"])
    return run


def fingerprint(text: str, phrase: int = 4) -> int:
    """The bits that over half of the text's phrase hashes have set."""
    words = text.encode().lower().split()
    count = max(len(words) - phrase + 1, 1) if words else 0
    votes = np.zeros(BITS, np.int64)
    for lo in range(0, count, HASHES):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + phrase]), SEED)
                              for i in range(lo, min(lo + HASHES, count))), np.dtype("<u8"))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


# --- search ------------------------------------------------------------------------------------

def near_fingerprints(groups: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints of ``groups`` which a
    chain of steps of at most ``radius`` bits connects; they are not all such pairs."""
    shards = _shards(groups.select("fingerprint"), _masks(groups.count(), radius))
    parts = F.ceil(F.count("*") / PART).cast("int").alias("parts")
    crowded = shards.groupBy("shard").agg(parts).where("parts > 1")
    # A part's tree goes to the searches of its own part and of all later ones.
    placed = shards.join(crowded, "shard", "left") \
        .withColumn("part", F.expr("cast(pmod(xxhash64(fingerprint), coalesce(parts, 1)) as int)")) \
        .withColumn("other", F.expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
    searches = placed.select(F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other"))
                             .alias("search"), "fingerprint",
                             F.expr("part <= other").alias("in_tree"), F.expr("part >= other").alias("asks"))
    return searches.repartition("search").sortWithinPartitions("search") \
        .mapInArrow(_search_shards(radius), "a long, b long")


def _masks(count: int, radius: int) -> list[int]:
    """Bits that name shards: any two fingerprints within ``radius`` agree on all bits
    of one mask, and a mask has enough bits to keep shards small."""
    wanted = max(0, round(log2(max(count, 1) / SHARD)))
    blocks = radius + 1
    while BITS * (blocks - radius) // blocks < min(wanted, 32):
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        bits = [bit for block in kept for bit in range(edges[block], edges[block + 1])]
        masks.append(sum(1 << bit for bit in bits[:wanted]))
    return masks


def _shards(prints: DataFrame, masks: list[int]) -> DataFrame:
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = ", ".join(f"xxhash64({m}L, fingerprint & {m}L)" for m in signed)
    return prints.select("fingerprint", F.explode(F.expr(f"array_distinct(array({keys}))")).alias("shard"))


def _search_shards(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] | None = None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if kept is not None:
                columns = [np.concatenate(c) for c in zip(kept, columns)]
            ends = np.flatnonzero(np.diff(columns[0])) + 1
            for lo, hi in zip([0, *ends[:-1]], ends):
                yield _links([c[lo:hi] for c in columns], radius)
            kept = [c[ends[-1]:] if len(ends) else c for c in columns]
        if kept is not None and len(kept[0]):
            yield _links(kept, radius)
    return run


def _links(columns: list[np.ndarray], radius: int) -> pa.RecordBatch:
    """Links within one search, as few as connect what is near."""
    _, prints, in_tree, asks = columns
    values = prints.view(np.uint64)
    tree = Tree(values, np.flatnonzero(in_tree))
    group, out = np.arange(len(values)), []
    for node, near in tree.search(np.flatnonzero(asks), radius):
        others, first = np.unique(group[near], return_index=True)
        new = others != group[node]
        if new.any():
            out += [(node, near[i]) for i in first[new]]
            group[np.isin(group, others)] = group[node]
    links = np.array(out, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(prints[links[:, 0]]), pa.array(prints[links[:, 1]])], ["a", "b"])


class Tree:
    """A tree over the fingerprints ``values[items]``."""

    def __init__(self, values: np.ndarray, items: np.ndarray):
        self.values, self.items = values, items
        self.children: list[tuple[int, Tree]] = []
        if len(items) > LEAF:
            self.items, rest = items[:1], items[1:]
            apart = np.bitwise_count(values[rest] ^ values[items[0]])
            rest = rest[np.argsort(apart, kind="stable")]
            ends = np.cumsum(np.bincount(apart, minlength=BITS + 1))
            self.children = [(bits, Tree(values, rest[lo:hi]))
                             for bits, (lo, hi) in enumerate(zip([0, *ends[:-1]], ends)) if hi > lo]

    def search(self, asked: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each item that any of ``values[asked]`` is near to, those that are."""
        apart = np.bitwise_count(self.values[self.items][:, None] ^ self.values[asked]).astype(np.int16)
        near = apart <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            yield self.items[i], asked[near[i]]
        for bits, child in self.children:
            follow = asked[np.abs(apart[0] - bits) <= radius]
            if len(follow):
                yield from child.search(follow, radius)

"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Documents with equal sets are folded into
one representative.  Several independent trees each place it in nodes, named by
the tokens of its set that come first in a random order, so two documents share a node
with a probability that grows with their Jaccard similarity.  In a node that is still
crowded, each document follows its two smallest tokens under that node's own order into
further nodes, as long as this parts the node's documents.

Small nodes are compared exhaustively, first on short sketches: the smallest hashes of each
set.  Full sets are fetched once for each document that a likely link connects to others, and
every link is confirmed on them.  Where a crowded family stays together, near copies are
linked first, and then only documents that no link connects yet are compared, in many
tasks.  With twelve trees that begin with three tokens, fewer than one pair in 5,000 never
meets at a similarity of 0.8, and one in 90,000 at 0.85.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.words import hash_words, mix, shingles, slices
from tidemark.session import stored

TREES = 12
TOKENS = 3             # tokens that name a node
NODE = 128             # documents compared at once; a node of more is crowded
BLOCK = 1024           # at most so many of a crowded node meet as many others in one step
BINS = 4096            # columns of the quick comparison within a node
SKETCH = 128           # tokens of a sketch
MARGIN = 0.2           # by which a sketch may underrate a similarity: over four standard deviations


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8,
                    trees: int = TREES, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: ``doc_id``, ``n_shingles``,
    ``component_id``, ``kept`` and the columns named in ``carry``.

    Documents are linked when the Jaccard similarity of their sets of
    ``shingle``-word shingles is at least ``similarity``; a component is what
    links connect, named by its smallest ``doc_id``.  The text of that id is
    ``kept``.  A text of fewer words is one shingle.  Texts that are null or have
    no word have no shingles, are linked with nothing and are kept.  Texts rather
    than ids are compared, so rows without a ``doc_id`` or with a repeated one are
    linked like any others.  A component without any id has no name; one of its
    texts is kept.  Rows equal in id and text are kept or dropped together.
    """
    percent = round(similarity * 10_000)
    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), *carry)
    schema = read.select("doc_id").schema.add("n_shingles", "long").add("low", "long") \
        .add("high", "long").add("paths", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.IntegerType())) \
        .add("text_key", "long")
    for name in carry:
        schema = schema.add(read.schema[name])
    sets = stored(read.mapInArrow(_sketches(shingle, trees, schema.names), schema), "sketches")
    same = ["n_shingles", "low", "high"]
    # The row of the smallest id stands for all of its set; rows without an id come last.
    row = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    heads = stored(sets.where("n_shingles > 0").groupBy(*same)
                   .agg(F.min(row).alias("head"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch"))
                   .withColumn("id", F.monotonically_increasing_id()), "heads")
    texts = heads.select("id", "head.doc_id", "head.text_key")
    likely = _joined(_nodes(heads), lambda members: _by_sketch(heads, members, similarity))
    groups = likely.withColumnRenamed("component", "node")
    sizes = groups.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    component = _joined(groups.join(sizes, "node").select("node", "id", "n", "least"),
                        lambda members: _similar(read, texts, members, shingle, percent))
    linked = component.join(heads.select("id", "head"), "id")
    first = linked.groupBy("component").agg(F.min("head").alias("first"))
    named = heads.join(linked.join(first, "component").select("id", "first"), "id", "left") \
        .select(*same, F.coalesce("first", "head").alias("first"))
    wordless = F.col("n_shingles") == 0
    return sets.drop("paths", "sketch").join(named, same, "left").select(
        "doc_id", "n_shingles", *carry,
        F.when(wordless, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (wordless | (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                     & F.col("text_key").eqNullSafe(F.col("first.text_key")))).alias("kept"))


def _joined(nodes: DataFrame, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(id, component)``: what ``links`` connects within the nodes ``(node, id, n, least)``."""
    nodes = stored(nodes, "nodes")
    component = connected_components(links(_blocks(nodes)))
    apart = stored(_cells(nodes.where(F.col("n") > NODE), component), "cells")
    if apart.isEmpty():
        return component
    return connected_components(component.select(F.col("id").alias("a"), F.col("component").alias("b"))
                                .union(links(apart)))


def _nodes(heads: DataFrame) -> DataFrame:
    """``(node, id, n, least)``: the nodes of several documents, their size and
    smallest document.  A node is named by its members, so one that several
    trees reach is compared once."""
    rows, done = heads.select("id", F.explode("paths").alias("path")), None
    while True:
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("least"),
                                         F.bit_xor(F.xxhash64("id")).alias("who"))
        placed = stored(rows.join(sizes.where("n > 1"), "path"), "placed")
        crowded = placed.where(F.col("n") > NODE)
        if crowded.isEmpty():
            return _named(placed, done)
        # The node's own order of tokens; each document goes where its two smallest lead.
        order = "array_sort(transform(sketch, token -> xxhash64(path, token)))"
        children = stored(crowded.join(heads.select("id", "sketch"), "id").select(
            "path", "n", "id", F.explode(F.expr(f"slice({order}, 1, 2)")).alias("child")), "children")
        largest = children.groupBy("path", "n", "child").count().groupBy("path", "n").agg(F.max("count").alias("most"))
        parting = largest.where("2 * most <= n").select("path")
        done = _named(placed.join(parting, "path", "left_anti"), done)
        rows = children.join(parting, "path", "left_semi").select("id", F.col("child").alias("path"))


def _named(placed: DataFrame, others: DataFrame | None) -> DataFrame:
    nodes = placed.select(F.xxhash64("n", "least", "who").alias("node"), "id", "n", "least").distinct()
    return nodes if others is None else nodes.union(others).distinct()


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(node, id)``: small nodes as they are, and crowded ones in blocks that
    share their smallest document, which connects near copies of it."""
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / NODE))
    return nodes.where(F.col("n") <= NODE).select("node", "id").union(
        nodes.where(F.col("n") > NODE).select(F.xxhash64("node", block).alias("node"),
                                              F.explode(F.array("id", "least")).alias("id"))
        .distinct())


def _cells(crowded: DataFrame, component: DataFrame) -> DataFrame:
    """``(node, id)``: parts of crowded nodes in which every two documents meet
    that are not both in the node's largest component."""
    rows = crowded.join(component, "id", "left") \
        .select("node", "id", F.coalesce("component", "id").alias("component"))
    main = rows.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node") \
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    size = F.least(F.greatest(F.col("n") / 8, F.lit(NODE)), F.lit(BLOCK))
    main = main.where("n > main.n").select(
        "node", F.col("main.component").alias("largest"),
        F.ceil((F.col("n") - F.col("main.n")) / size).alias("others"),
        F.ceil(F.col("main.n") / size).alias("own"))
    # Blocks of the largest component are numbered after those of the others, and meet only these.
    return rows.join(main, "node").withColumn("inside", F.expr("component = largest")) \
        .withColumn("block", F.expr("if(inside, others + pmod(xxhash64(id), own), "
                                    "pmod(xxhash64(id), others))")) \
        .withColumn("other", F.expr("explode(sequence(0L, if(inside, others, others + own) - 1))")) \
        .where("block <> other") \
        .select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
                .alias("node"), "id")


def _by_sketch(heads: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect what is likely to be similar in each node of
    ``members (node, id)``."""
    return members.join(heads.select("id", "n_shingles", "sketch"), "id") \
        .select("node", "id", F.concat(F.array(F.col("n_shingles").cast("int")), "sketch").alias("tokens")) \
        .repartition("node").sortWithinPartitions("node", "id") \
        .mapInArrow(_compare(lambda ids, sets: _likely(ids, sets, similarity - MARGIN)), "a long, b long")


def _similar(docs: DataFrame, texts: DataFrame, members: DataFrame, shingle: int,
             percent: int) -> DataFrame:
    """Links ``(a, b)`` between the documents of each node of ``members (node,
    id)``.  ``texts (id, doc_id, text_key)`` tells which row of ``docs`` an id is."""
    places = members.groupBy("id").agg(F.collect_list("node").alias("nodes")).join(texts, "id") \
        .withColumnsRenamed({"doc_id": "named", "text_key": "key"})
    return docs.select("doc_id", "text", "text_key") \
        .join(places, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("named"))) \
        .select("id", "text", "nodes") \
        .mapInArrow(_full_sets(shingle), "node long, id long, tokens binary") \
        .repartition("node").sortWithinPartitions("node", "id") \
        .mapInArrow(_compare(lambda ids, sets: _links(ids, sets, percent)), "a long, b long")


def _sketches(shingle: int, trees: int, names: list[str]):
    rng = np.random.default_rng(7)
    count = trees * TOKENS
    flips = rng.integers(0, 2**63, count, dtype=np.uint64)
    factors = rng.integers(0, 2**62, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                words = hash_words(part.column(1))
                sets = [shingles(words.hashes[a:b], shingle)
                        for a, b in zip(words.first[:-1], words.first[1:])]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                paths = np.zeros((len(sets), trees), np.uint64)
                digests = np.zeros((2, len(sets)), np.uint64)
                # Sets are sorted; 31 bits of a hash are enough for an estimate.
                smallest = [(s[:SKETCH] >> np.uint64(33)).astype(np.int32) for s in sets]
                if len(full):
                    tokens = np.concatenate([sets[i] for i in full])
                    first = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for i, salt in enumerate((1, 2)):
                        digests[i, full] = np.add.reduceat(mix(tokens + np.uint64(salt)), first)
                    for tree in range(trees):
                        path = np.full(len(full), tree + 1, np.uint64)
                        for j in range(tree * TOKENS, (tree + 1) * TOKENS):
                            path = mix(path + np.minimum.reduceat(
                                (tokens ^ flips[j]) * factors[j], first))
                        paths[full, tree] = path
                offsets = np.concatenate([[0], np.cumsum((sizes > 0) * trees)])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()),
                    pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                             pa.array(paths[full].ravel().view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, smallest)]), pa.int32()),
                                             pa.array(np.concatenate(smallest))),
                    *part.columns[2:]], names)
    return run


def _full_sets(shingle: int):
    """The full set of each document, once for each node that it is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                words = hash_words(part.column(1))
                ids, places = part.column(0).to_pylist(), part.column(2).to_pylist()
                for i, nodes in enumerate(places):
                    tokens = shingles(words.hashes[words.first[i]:words.first[i + 1]],
                                      shingle).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes, pa.int64()), pa.array([ids[i]] * len(nodes), pa.int64()),
                         pa.array([tokens] * len(nodes), pa.binary())], ["node", "id", "tokens"])
    return run


def _compare(links: Callable[[list[int], list[np.ndarray]], list[tuple[int, int]]]):
    """``links`` of the documents and tokens of each node, read from rows sorted by node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sets = None, [], []
        for batch in batches:
            found = []
            nodes, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for i, tokens in enumerate(batch.column(2)):
                if nodes[i] != node:
                    found += links(ids, sets)
                    node, ids, sets = nodes[i], [], []
                if not ids or ids[-1] != docs[i]:      # a repeated id is compared once
                    ids.append(int(docs[i]))
                    sets.append(np.frombuffer(tokens.as_buffer(), np.uint64).copy() if pa.types.is_binary(tokens.type)
                                else tokens.values.to_numpy().copy())
            yield _edges(found)
        yield _edges(links(ids, sets))
    return run


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                       pa.array([b for _, b in found], pa.int64())], ["a", "b"])


def _likely(ids: list[int], sketches: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect documents whose estimated similarity is high enough.

    A sketch is a set's size and its smallest tokens.  Of two sets, those below the point
    where the larger one's sketch ends are compared.
    """
    n = len(ids)
    sizes = np.array([s[0] for s in sketches], np.float32) if n else np.zeros(0, np.float32)
    filled = np.zeros((n, BINS), np.float32)
    for i, s in enumerate(sketches):
        filled[i, s[1:] % BINS] = 1
    common = filled @ filled.T
    seen = np.minimum(1, SKETCH / np.maximum(sizes[:, None], sizes[None, :]))
    near = common >= similarity * ((sizes[:, None] + sizes[None, :]) * seen - common)
    group = np.arange(n)
    while True:
        lower = np.where(near, group, n).min(axis=1, initial=n)
        lower = np.minimum(lower, group)
        if (lower == group).all():
            return [(ids[g], ids[i]) for i, g in enumerate(group.tolist()) if g != i]
        group = lower


def _links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar in one node.  Pairs that earlier
    links connect already are not compared, so a node of near copies costs one
    comparison for each of them."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    if n > 3:
        # Tokens fall into bins; a bin that only one of two sets fills holds a token that
        # only that set has, so too many of them rule a pair out.
        filled = np.zeros((n, BINS), np.float32)
        for i, s in enumerate(sets):
            filled[i, (s % np.uint64(BINS)).astype(np.int64)] = 1
        bins = filled.sum(axis=1)
        apart = bins[:, None] + bins[None, :] - 2 * (filled @ filled.T)
        most = (10_000 - percent) / (10_000 + percent) * (sizes[:, None] + sizes[None, :])
        near = np.triu(apart <= most + 1e-3, 1)
    else:
        near = np.triu(np.ones((n, n), bool), 1)
    group, out = list(range(n)), []
    for i, j in zip(*np.nonzero(near)):
        if group[i] == group[j]:
            continue
        small, large = sorted((int(sizes[i]), int(sizes[j])))
        if small * 10_000 < percent * large:
            continue
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if common * 10_000 >= percent * (small + large - common):
            out.append((ids[i], ids[j]))
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    return out

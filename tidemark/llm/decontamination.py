"""Benchmark passages in training documents, by spaced-seed hashing.

A spaced seed is a fixed mask over consecutive words: some positions count, the
others are ignored.  Every window of a document is hashed once per mask and
looked up among the windows of the benchmark, so a copied passage is found even
where single words were replaced.  The masks are chosen so that a passage is hit
wherever the replaced words that the rule allows may stand.  Each hit fixes an
alignment of the document with the benchmark item, and the words around it are
compared one by one.

Everything is Spark SQL.  The documents are read once, in one stage, and only hits are
shuffled; for a benchmark too large for memory, hashes of the windows are too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1: the word counts, 0: it is ignored.  Together they hit any 12, 11 or 10 aligned words
# of which two differ, and any 9 or 8 of which one differs.
MASKS = ("00111111", "01011011", "11011100", "11100011")
SPAN = 8
SHORTEST = 5                  # items of fewer words are too common to tell a copy by
SEEDS_IN_MEMORY = 400_000     # benchmark windows (about 50 bytes each) sent to every executor


def masks_for(size: int) -> tuple[str, ...]:
    """The masks for an item of ``size`` words: a short one may differ in any one word."""
    return MASKS if size >= SPAN else tuple("1" * i + "0" + "1" * (size - i - 1) for i in range(size))


def _word_hashes(text: str) -> Column:
    return F.expr(f"transform(array_remove(split(lower({text}), '[\\\\s\\\\p{{Punct}}]+'), ''), "
                  "w -> xxhash64(w))")


def _seeds(words: str, at: str, masks: tuple[str, ...]) -> str:
    """One hash for each mask from the word ``at`` on; null where the mask reaches past the end."""
    hashes = [f"if({at} >= 0 and {at} + {len(mask)} <= size({words}), xxhash64('{mask}', "
              + ", ".join(f"get({words}, {at} + {i})" for i, bit in enumerate(mask) if bit == "1") + "), null)"
              for mask in masks]
    return f"array({', '.join(hashes)})"


def contaminated(docs: DataFrame, benchmark: DataFrame, keys: tuple[str, ...] = ("doc_id",),
                 overlap: int = 12, agreement: float = 0.8) -> DataFrame:
    """``keys``, ``item_id``, ``matched_words`` and ``overlap_words`` for every
    document (``text`` and the columns ``keys``) and item of ``benchmark
    (item_id, text)`` that share a passage.

    They share one when, in some ``overlap`` aligned words (all words of a
    shorter item), at least the share ``agreement`` is equal; ``matched_words``
    is the largest number of equal words in such a stretch.  Words ignore case
    and ASCII punctuation.  Texts that are null or shorter than ``SHORTEST`` words
    match nothing.  With the values given here no such passage is missed; with a lower
    ``agreement`` some are.  Rows with equal ``keys`` count as one document, rows with an
    equal ``item_id`` as separate passages of one item.
    """
    items = benchmark.select("item_id", _word_hashes("text").alias("item_words")) \
        .where(F.size("item_words") >= SHORTEST).distinct()
    sizes = items.select(F.least(F.size("item_words"), F.lit(SPAN)).alias("n")).distinct().collect()
    masks = tuple(mask for n in sorted({r["n"] for r in sizes} | {SPAN}, reverse=True) for mask in masks_for(n))
    own = F.expr(" ".join([f"case least(size(item_words), {SPAN})"] + [
        f"when {n} then array({', '.join(str(m in masks_for(n)).lower() for m in masks)})"
        for n in range(SHORTEST, SPAN + 1)] + ["end"]))
    each = items.select("item_id", "item_words", own.alias("own"),
                        F.explode(F.expr("sequence(0, size(item_words) - 1)")).alias("j"))
    seeds = each.select(
        "item_id", "j", F.size("item_words").alias("item_size"), "own",
        F.xxhash64("item_words").alias("passage"), F.expr(_seeds("item_words", "j - 1", masks)).alias("before"),
        F.posexplode(F.expr(_seeds("item_words", "j", masks))).alias("mask", "seed")) \
        .where("seed is not null and own[mask]").withColumn("before", F.expr("before[mask]")).drop("own", "mask")
    in_memory = seeds.count() <= SEEDS_IN_MEMORY
    # Words travel with their windows only where those stay in their task.
    words = docs.select(*keys, _word_hashes("text").alias("words"))
    carried = ["words"] if in_memory else []
    hashed = words.select(*keys, "words", F.explode(F.expr("sequence(0, size(words) - 1)")).alias("i")) \
        .where("i >= 0") \
        .select(*keys, "words", "i", F.expr(_seeds("words", "i - 1", masks)).alias("previous"),
                F.posexplode(F.expr(_seeds("words", "i", masks))).alias("mask", "seed")) \
        .where("seed is not null").select(*keys, *carried, "i", "seed", F.expr("previous[mask]").alias("previous"))
    # Of neighbouring hits on one alignment only the first is followed up.
    hits = hashed.join(F.broadcast(seeds) if in_memory else seeds, "seed") \
        .where("before is null or previous is null or previous <> before") \
        .select(*keys, *carried, "item_id", "passage", "item_size", (F.col("i") - F.col("j")).alias("shift"))
    if not in_memory:
        hits = hits.distinct()
        texts = words.withColumnsRenamed({k: f"_{k}" for k in keys})
        same = [hits[k].eqNullSafe(texts[f"_{k}"]) for k in keys]
        hits = hits.join(texts, same).drop(*[f"_{k}" for k in keys])
    hits = hits.withColumn("aligned", F.expr(
        "slice(words, greatest(shift, 0) + 1, item_size + least(shift, 0))")).drop("words", "item_size") \
        .dropDuplicates([*keys, "item_id", "passage", "shift"])
    compared = hits.join(items.withColumn("passage", F.xxhash64("item_words")),
                         ["item_id", "passage"]).select(
        *keys, "item_id", F.least(F.lit(overlap), F.size("item_words")).alias("overlap_words"),
        F.expr("zip_with(aligned, slice(item_words, greatest(-shift, 0) + 1, size(aligned)), "
               "(a, b) -> int(a = b))").alias("same"))
    best = F.expr("array_max(transform(sequence(0, greatest(size(same) - overlap_words, 0)), "
                  "s -> aggregate(slice(same, s + 1, overlap_words), 0, (n, x) -> n + x)))")
    return compared.select(*keys, "item_id", best.alias("matched_words"), "overlap_words") \
        .where(F.col("matched_words") >= agreement * F.col("overlap_words")) \
        .groupBy(*keys, "item_id").agg(F.max("matched_words").alias("matched_words"),
                                       F.max("overlap_words").alias("overlap_words"))

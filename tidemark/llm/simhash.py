"""SimHash fingerprints and exact search within a Hamming radius.

A term is a pair of neighbouring words, weighted by how often it occurs.  Every
occurrence votes on each bit of the fingerprint with that bit of its hash.
Votes are counted two bits to a number, so 32 sums serve 64 bits, and the count
of each document is aggregated where it is read.

Search cuts fingerprints into blocks.  Two that differ in at most ``radius``
bits agree on all but ``radius`` blocks, so one table for each choice of the
agreeing blocks finds every such pair.  Everything is Spark SQL.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.numbering import number_rows
from tidemark.session import stored

BITS = 64
BLOCKS = 6


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (a long of 64 bits) for every distinct
    ``keys`` of ``docs``, which must name one text each.

    Words are split at white space; a text of one word is one term.  A null
    text counts as empty, which is one empty word.  A tied vote leaves its bit
    at 0.
    """
    words = docs.select(*keys, F.expr(
        f"transform(split(coalesce({text}, ''), '\\\\s+'), w -> xxhash64(w))").alias("words"))
    each = words.select(*keys, "words", F.explode(
        F.expr("sequence(0, greatest(size(words) - 2, 0))")).alias("i"))
    terms = each.select(*keys, F.expr("xxhash64(words[i], get(words, i + 1))").alias("term"))
    lanes = [F.sum(F.expr(f"shiftright(term, {i}) & 4294967297L")).alias(f"v{i}")
             for i in range(32)]
    votes = terms.groupBy(*keys).agg(F.count("*").alias("n"), *lanes)
    bits = [f"shiftleft(bigint(2 * (v{i} & 4294967295L) > n), {i})" for i in range(32)] + \
        [f"shiftleft(bigint(2 * shiftrightunsigned(v{i}, 32) > n), {i + 32})" for i in range(32)]
    return votes.select(*keys, F.expr(" | ".join(bits)).alias("fingerprint"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal bits of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_fingerprints(queries: DataFrame, pool: DataFrame, radius: int = 3) -> DataFrame:
    """``(query, found, distance)``: every pair of a fingerprint of ``queries``
    and one of ``pool``, both given in a column ``fingerprint``, that differ
    in at most ``radius`` bits.  Repeated fingerprints count once, nulls never."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    edges = [round(BITS * i / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in kept)
             for kept in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = ", ".join(f"fingerprint & {m}L" if m != -(1 << 63) else "fingerprint" for m in signed)

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.select("fingerprint").where("fingerprint is not null").distinct().select(
            F.col("fingerprint").alias(name),
            F.posexplode(F.expr(f"array({tables})")).alias("block_table", "block"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return blocks(queries, "query").join(blocks(pool, "found"), ["block_table", "block"]) \
        .where(distance <= radius).select("query", "found", distance.alias("distance")).distinct()


def edit_report(docs: DataFrame, radius: int = 3, searched: str = "doc_id % 100 = 0") -> DataFrame:
    """How fingerprints stand up to an edit, for each row of ``docs (doc_id, text)``.

    The edited text has its last third, ``floor(n_chars / 3)`` characters, replaced by
    as many from the start of the next document (all of it, if it is shorter).
    Documents follow each other in descending ``doc_id``, nulls last, and the
    first follows the last; rows equal in id and text count as one there.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` in hexadecimal, ``near_edited`` and ``near_next`` (the likeness to
    the edited text's and to the next document's fingerprint), and
    ``near_fingerprints``: for documents that meet ``searched``, how many other
    fingerprints lie within ``radius`` bits, else null.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", "text", F.xxhash64("doc_id", "text").alias("k"),
                F.crc32(F.col("text").cast("binary")).alias("c"))
    rows = texts.groupBy("doc_id", "k", "c", F.char_length("text").alias("n_chars")) \
        .agg(F.count("*").cast("int").alias("copies"))
    numbered, count = number_rows(rows, [F.desc_nulls_last("doc_id"), "k", "c"])
    following = numbered.select(F.col("k").alias("next_k"), F.col("c").alias("next_c"),
                                F.expr(f"pmod(row_number - 1, {max(count, 1)}L)").alias("row_number"))
    pairs = stored(numbered.join(following, "row_number").drop("row_number"), "neighbours")
    body = texts.select("k", "c", "text")
    wanted = pairs.select(F.col("next_k").alias("k"), F.col("next_c").alias("c"),
                          F.col("k").alias("for_k"), F.col("c").alias("for_c"),
                          F.floor(F.col("n_chars") / 3).cast("int").alias("cut"))
    heads = body.join(wanted, ["k", "c"]).select(
        F.col("for_k").alias("k"), F.col("for_c").alias("c"), "cut",
        F.expr("substring(text, 1, cut)").alias("head")).dropDuplicates(["k", "c"])
    edited = body.join(heads, ["k", "c"]).select("k", "c", "text", F.expr(
        "concat(substring(text, 1, char_length(text) - cut), head)").alias("edited"))
    both = edited.select("k", "c", F.explode(F.array(
        F.struct(F.col("text"), F.lit(None).cast("binary").alias("sha")),
        F.struct(F.col("edited").alias("text"),
                 F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("sha")))).alias("x")) \
        .select("k", "c", "x.text", "x.sha")
    prints = stored(fingerprints(both, ["k", "c", "sha"]), "fingerprints")
    own = prints.where("sha is null").select("k", "c", "fingerprint")
    after = prints.where("sha is not null").select(
        "k", "c", F.lower(F.hex("sha")).alias("edited_sha256"), F.col("fingerprint").alias("after"))
    following = own.select(F.col("k").alias("next_k"), F.col("c").alias("next_c"),
                           F.col("fingerprint").alias("next"))
    result = pairs.join(own, ["k", "c"]).join(after, ["k", "c"]).join(following, ["next_k", "next_c"])
    near = near_fingerprints(pairs.where(searched).join(own, ["k", "c"]), own, radius) \
        .groupBy(F.col("query").alias("fingerprint")).agg((F.count("*") - 1).alias("n_near"))
    as_text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return result.join(near, "fingerprint", "left").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        as_text("fingerprint").alias("fingerprint"), as_text("after").alias("edited_fingerprint"),
        likeness("fingerprint", "after").alias("near_edited"),
        likeness("fingerprint", "next").alias("near_next"),
        F.expr(f"if({searched}, n_near, null)").alias("near_fingerprints"),
        F.expr("explode(array_repeat(0, copies))").alias("copy")).drop("copy")

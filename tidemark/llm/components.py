"""Connected components of a graph of any size, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of the edges ``(a, b)``; the
    component is its smallest vertex.

    Alternates two contractions until nothing changes: every vertex links its
    larger neighbours to the smallest vertex it knows, then links its smaller
    neighbours and itself to it.  The number of passes grows with the logarithm of the
    longest chain, the number of edges never grows, and a vertex with many
    neighbours is only ever aggregated and joined, both of which Spark splits.
    Edges with a null end are ignored.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("a is not null and b is not null and a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003),
                          F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")) \
                .union(links.select("v", "v")).distinct()
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")) \
            .select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"),
                                                              F.col("m").alias("v"))
        links = stored(small.union(least).distinct(), "links")

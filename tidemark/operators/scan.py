"""Ordered scans that stay parallel when one key holds much of the data.

A running aggregate "per key, in arrival order" is naturally written as
``Window.partitionBy(key).orderBy(seq).rowsBetween(unboundedPreceding, 0)``.
That puts every row of a key into one task, so a hot key (a crawler, a chatty
sensor, a frequent word) becomes one enormous task, and an unkeyed running
total runs on a single task.  The functions here compute the same results in
two phases:

1. Cut each key's order range into *chunks* - contiguous ranges of the order
   column (for example ``seq`` ranges).  Partition by ``(key, chunk)`` and run
   the window inside each chunk.
2. Aggregate each chunk to one row, run the window over the small table of
   chunk totals per key to get each chunk's *offset* (everything before it),
   and join the offsets back on ``(key, chunk)``.

Chunks hold about a million rows, so their number grows with the data and a task's
work does not.

The large side is shuffled once, by ``(key, chunk)``: the chunk totals are
read from the windowed rows, both branches share that one exchange, the join
reuses its partitioning, and only the small chunk table moves again.  Aggregates must be
associative: sums, counts, minima and maxima, including minima and maxima of
structs, which give "first record" and "record holding the maximum".
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
ROWS_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class Agg:
    """An associative aggregate: ``kind`` is ``sum``, ``min`` or ``max``."""

    kind: str
    expr: Column


def running_sum(expr: Column) -> Agg:
    return Agg("sum", expr)


def running_count(condition: Column | None = None) -> Agg:
    one = F.lit(1).cast("bigint")
    return Agg("sum", one if condition is None else F.when(condition, one).otherwise(0))


def running_min(expr: Column) -> Agg:
    return Agg("min", expr)


def running_max(expr: Column) -> Agg:
    return Agg("max", expr)


_AGG_FN = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind == "sum":
        return (F.when(before.isNull() & local.isNull(), F.lit(None))
                .otherwise(F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))))
    if kind == "min":
        return F.least(before, local)
    return F.greatest(before, local)


def default_chunks(df: DataFrame) -> int:
    """Chunk count: a few per core, so every core has chunks of the hot key."""
    return max(64, 4 * df.sparkSession.sparkContext.defaultParallelism)


def range_chunk(df: DataFrame, column: str, chunks: int | None = None) -> Column:
    """A chunk number rising with ``column``: equi-depth ranges of its values.

    The boundaries are approximate quantiles (one small aggregation job), so
    outlying values - a reading stamped hours off - do not squeeze the bulk
    of the data into a few chunks.  Ranges of more than ``ROWS_PER_CHUNK`` rows are cut
    further, evenly by value, so the list of boundaries stays short; the outermost
    values have narrow ranges of their own.  Null values fall in chunk 0.
    """
    chunks = chunks or default_chunks(df)
    tail = 1 / (50 * chunks)
    qs = [tail, *[i / chunks for i in range(1, chunks)], 1 - tail] if chunks > 1 else []
    found = df.agg(F.count(column), F.min(column), F.max(column),
                   *[F.percentile_approx(column, qs, 100 * chunks)] * bool(qs)).first()
    rows, low, high = found[:3]
    bounds = sorted(set(found[3] or [])) if qs else []
    parts = -(-rows // (chunks * ROWS_PER_CHUNK))
    place = _count_at_or_below(F.col(column), bounds)
    if parts <= 1 or not isinstance(df.schema[column].dataType, T.NumericType):
        return place
    edges = F.array(*[F.lit(b) for b in [low, *bounds, high + 1]])
    start, end = F.get(edges, place.cast("int")), F.get(edges, place.cast("int") + 1)
    inner = F.floor((F.col(column) - start) * F.lit(parts) / F.greatest(end - start, F.lit(1)))
    return F.coalesce(place * parts + F.greatest(F.lit(0), F.least(inner, F.lit(parts - 1))), F.lit(0)) \
        .cast("bigint")


def _count_at_or_below(v: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at or below ``v``.

    Bounds lie in one flat array, so the plan stays small however many there
    are.  Every ``step``-th bound tells the group, a look into that group the rest.
    """
    if not bounds:
        return F.lit(0).cast("bigint")
    step = math.isqrt(len(bounds)) + 1
    values = F.array(*[F.lit(b) for b in bounds])
    groups = F.array(*[F.lit(b) for b in bounds[step - 1::step]] or [F.lit(bounds[-1])])
    full = F.size(F.filter(groups, lambda b: b <= v)) if len(bounds) >= step else F.lit(0)
    rest = F.filter(F.slice(values, full * step + 1, F.lit(step)), lambda b: b <= v)
    return (full * step + F.size(rest)).cast("bigint")


def _not_null(df: DataFrame, chunk: Column) -> Column:
    """The chunk as a non-nullable column.  The self-join on the chunk would
    otherwise add a not-null filter to one branch only, and the two branches
    could no longer share their shuffle.  A struct is never null."""
    dtype = df.select(chunk.alias("_c")).schema["_c"].dataType
    if isinstance(dtype, T.StructType):
        return chunk
    return F.coalesce(chunk, F.lit(0).cast(dtype))


def _window(by: list[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def _chunked(df: DataFrame, by: list[str], chunk: Column | str,
             dedupe_on: list[str] | None, extra: dict[str, Column] | None = None
             ) -> tuple[DataFrame, list[str], str]:
    """Attach the chunk (a new column, or an existing column named by
    ``chunk``) and, when dropping copies, co-locate them with their chunk in
    the same shuffle.  Without copies to drop, the window's own requirement
    places the exchange, so input already partitioned by ``(by, chunk)`` -
    the output of an earlier scan on the same chunk column - is not shuffled
    again."""
    name = chunk if isinstance(chunk, str) else CHUNK
    x = df if isinstance(chunk, str) else df.withColumn(CHUNK, _not_null(df, chunk))
    for col_name, expr in (extra or {}).items():
        x = x.withColumn(col_name, expr)
    pk = list(by) + [name]
    if dedupe_on:
        x = x.repartition(*pk).dropDuplicates(pk + list(dedupe_on))
    return x, pk, name


def ordered_scan(df: DataFrame, by: list[str], order: list[str | Column],
                 chunk: Column | str, aggs: dict[str, Agg], inclusive: bool = True,
                 dedupe_on: list[str] | None = None, coarse: Column | None = None) -> DataFrame:
    """Add one column per ``aggs`` entry: the aggregate over the rows of the
    same ``by`` key that come before this row in ``order`` (and the row itself
    when ``inclusive``).

    ``chunk`` (an expression, or the name of an existing column) must never
    decrease along ``order`` within a key and never be null; ``by`` columns
    must not be null.  ``dedupe_on`` drops redelivered
    copies in the same shuffle (copies share key and chunk).  A row with no
    earlier rows gets null for an exclusive scan.

    Where chunks are many, ``coarse``, a function of the column ``chunk`` that rises
    with it, groups them, so that no task receives all chunk totals of a key.
    """
    x, pk, name = _chunked(df, by, chunk, dedupe_on)
    w_local = _window(pk).orderBy(*order)
    upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w_local.rowsBetween(Window.unboundedPreceding, -1)
    cols = [_AGG_FN[a.kind](a.expr).over(upto).alias(f"_li_{n}") for n, a in aggs.items()]
    if not inclusive:
        cols += [_AGG_FN[a.kind](a.expr).over(before).alias(f"_le_{n}")
                 for n, a in aggs.items()]
    local = x.select("*", *cols)
    # A chunk's total is the inclusive running value of its last row.  It is
    # read from the windowed rows, which are already partitioned by chunk, so
    # the input is shuffled only once.
    last = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    totals = local.groupBy(*pk).agg(*[F.max_by(F.col(f"_li_{n}"), last).alias(f"_t_{n}")
                                      for n in aggs])
    if coarse is None:
        w_prev = _window(by).orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*pk, *[_AGG_FN[a.kind](F.col(f"_t_{n}")).over(w_prev)
                                       .alias(f"_o_{n}") for n, a in aggs.items()])
    else:
        offsets = ordered_scan(totals.withColumnRenamed(name, "chunk"), by, ["chunk"], coarse,
                               {f"_o_{n}": Agg(a.kind, F.col(f"_t_{n}")) for n, a in aggs.items()},
                               inclusive=False).withColumnRenamed("chunk", name)
    joined = local.join(offsets, on=pk, how="inner")
    tag = "_li_" if inclusive else "_le_"
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(a.kind, F.col(f"_o_{n}"), F.col(f"{tag}{n}")).alias(n)
          for n, a in aggs.items()])


def ordered_neighbors(df: DataFrame, by: list[str], order: list[str],
                      chunk: Column | str, fields: list[str],
                      dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``prev`` and ``next``: structs of ``fields`` of the row just before
    and just after this one within its ``by`` key in ``order`` (null at the
    ends), computed chunk by chunk like :func:`ordered_scan`.
    """
    val = F.struct(*[F.col(c) for c in fields])
    x, pk, name = _chunked(df, by, chunk, dedupe_on, {"_val": val})
    w = _window(pk).orderBy(*order)
    local = x.select("*", F.lag("_val").over(w).alias("_lag"),
                     F.lead("_val").over(w).alias("_lead"))
    key = F.struct(*[F.col(c) for c in order])
    # First and last row of each chunk, from the rows already partitioned by chunk.
    ends = local.groupBy(*pk).agg(F.min_by("_val", key).alias("_first"),
                                  F.max_by("_val", key).alias("_last"))
    w2 = _window(by).orderBy(name)
    ends = ends.select(*pk, F.lag("_last").over(w2).alias("_prev_last"),
                       F.lead("_first").over(w2).alias("_next_first"))
    joined = local.join(ends, on=pk, how="inner")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce("_lag", "_prev_last").alias("prev"),
                         F.coalesce("_lead", "_next_first").alias("next"))

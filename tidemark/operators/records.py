"""Record-at-a-time operators: maps, flat maps, filters, keys, routes, merges.

All are narrow transformations (no shuffle) built from column expressions,
so they fuse into one generated stage with the scan and the sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import split_dropping_trailing, strict_int, strict_long


def square(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = ``value`` squared, widened to 64 bits first."""
    v = F.col(value).cast("bigint")
    return df.withColumn(name, v * v)


def powers(df: DataFrame, value: str, exponents: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """One row per exponent: ``power`` and ``value`` raised to it as a 64-bit
    integer.  A result beyond 64 bits is null rather than wrapped."""
    v = F.col(value).cast("bigint")
    terms = []
    for p in exponents:
        term = F.lit(1).cast("bigint")
        for _ in range(p):
            term = F.try_multiply(term, v)
        terms.append(F.struct(F.lit(p).cast("int").alias("power"), term.alias("value")))
    return (df.withColumn("_p", F.explode(F.array(*terms)))
            .withColumn("power", F.col("_p.power"))
            .withColumn(value, F.col("_p.value")).drop("_p"))


def is_even(value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return (v % 2) == 0


def parity_key(value: str) -> Column:
    """``even`` or ``odd``; the sign does not matter (-1 is odd)."""
    return F.when(is_even(value), F.lit("even")).otherwise(F.lit("odd"))


def route_by_equality(column: str, routes: dict[str, str], default: str) -> Column:
    """First-match route: the route of the first value ``column`` equals
    exactly (case, spaces and Unicode matter), else ``default``; null goes to
    ``default``."""
    expr = None
    for value, route in routes.items():
        cond = F.col(column).eqNullSafe(F.lit(value))
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_delimited_reading(df: DataFrame, line: str = "line") -> DataFrame:
    """Type ``id,ts,vc`` lines: add ``id``, ``ts``, ``vc`` and ``valid``.

    Fields are split at commas with trailing empty fields dropped; a line is
    valid with at least three fields, a signed 64-bit ``ts`` and a signed
    32-bit ``vc`` of ASCII digits.  Nothing is trimmed and extra fields are
    ignored.  Invalid lines get nulls and ``valid`` false.
    """
    fields = split_dropping_trailing(F.col(line), ",")
    x = df.withColumn("_f", fields)
    ts = strict_long(F.get(F.col("_f"), 1))
    vc = strict_int(F.get(F.col("_f"), 2))
    valid = (F.size("_f") >= 3) & ts.isNotNull() & vc.isNotNull()
    x = x.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return (x.withColumn("id", F.when(F.col("valid"), F.get(F.col("_f"), 0)))
            .withColumn("ts", F.when(F.col("valid"), ts))
            .withColumn("vc", F.when(F.col("valid"), vc))
            .drop("_f"))


def tag_and_union(parts: dict[str, DataFrame], tag: str, columns: list[str]) -> DataFrame:
    """Merge same-shaped inputs into one, each row tagged with its input's name;
    duplicates across inputs are kept."""
    out = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias(tag), *columns)
        out = part if out is None else out.unionByName(part)
    return out


def parse_key_value(df: DataFrame, line: str = "line") -> DataFrame:
    """Type ``key,value`` lines: add ``key``, ``value`` (signed 64-bit) and
    ``valid``; the same splitting and strictness as readings, extra fields
    ignored."""
    fields = split_dropping_trailing(F.col(line), ",")
    x = df.withColumn("_f", fields)
    value = strict_long(F.get(F.col("_f"), 1))
    valid = F.coalesce((F.size("_f") >= 2) & value.isNotNull(), F.lit(False))
    return (x.withColumn("valid", valid)
            .withColumn("key", F.when(F.col("valid"), F.get(F.col("_f"), 0)))
            .withColumn("value", F.when(F.col("valid"), value))
            .drop("_f"))

"""Alarms with two thresholds: one value raises an alarm, a lower one clears it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.fold import ordered_fold
from tidemark.operators.scan import range_chunk


def _after(alarm: Column, raised: Column) -> Column:
    return F.struct(alarm.alias("on"), raised.cast("bigint").alias("raised"))


def _then(earlier: Column, later: Column) -> Column:
    """What two stretches of readings do, one after the other."""
    def begun(name: str) -> Column:
        first = earlier[name]
        second = F.when(first["on"], later["on"]).otherwise(later["off"])
        return _after(second["on"], first["raised"] + second["raised"]).alias(name)
    return F.struct(begun("off"), begun("on"))


def threshold_alarms(readings: DataFrame, key: str, order: list[str], value: str, raise_at: float,
                     clear_below: float, chunk: Column | None = None) -> DataFrame:
    """One row for each alarm of a ``key``, whose readings are taken in ``order`` (time,
    then a number that tells equal times apart).

    A reading of at least ``raise_at`` raises an alarm where none is on, and one below
    ``clear_below`` clears it.  Returns the key, ``raised`` and ``cleared`` (structs of the
    ``order`` columns; ``cleared`` is null for an alarm that is still on), ``peak`` and
    ``readings``, both without the clearing reading.  Values must not be null.

    A stretch of readings is written as what it does to an alarm that is on or off at its
    start, and how many alarms it raises, so long series are scanned in parts.
    """
    v = F.col(value)
    high, low = v >= raise_at, v < clear_below
    effect = F.struct(_after(high, high).alias("off"), _after(~low, F.lit(0)).alias("on"))
    if chunk is None:
        chunk = range_chunk(readings, order[0])
    x = ordered_fold(readings.select(key, *order, value), [key], order, chunk, effect, _then, "_effect")
    on, was_on = F.col("_effect.off.on"), F.coalesce(F.col("_effect_before.off.on"), F.lit(False))
    at = F.struct(*order)
    return x.where(on | was_on).groupBy(key, F.col("_effect.off.raised").alias("_alarm")).agg(
        F.min(at).alias("raised"), F.min(F.when(~on, at)).alias("cleared"),
        F.max(F.when(on, v)).alias("peak"), F.count(F.when(on, 1)).alias("readings")).drop("_alarm")

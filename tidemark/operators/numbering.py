"""Global row numbers without gathering the rows in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

_BITS = 33     # monotonically_increasing_id: partition number above, position below


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_number"
                ) -> tuple[DataFrame, int]:
    """``df`` with its rows numbered from 0 in ``order``, and their count.

    Rows are dealt to ranges of the order and sorted within them; a range's
    first number is the size of those before it, of which the driver reads one
    count for each partition.  Rows that are equal in ``order`` may be spread over several ranges,
    so that a frequent value makes no large task.
    """
    spark = df.sparkSession
    by = [F.expr(c) if isinstance(c, str) else c for c in order]
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = stored(tied.repartitionByRange(*by, "_tie").sortWithinPartitions(*by, "_tie")
                    .drop("_tie").withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", _BITS)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    ends = list(accumulate(n for _, n in sizes))
    starts = spark.createDataFrame([(p, e - n) for (p, n), e in zip(sizes, ends)],
                                   "_part long, _start long")
    numbered = placed.join(F.broadcast(starts), part == F.col("_part"))
    position = F.col("_at").bitwiseAND(F.lit((1 << _BITS) - 1))
    return numbered.select(*df.columns, (F.col("_start") + position).alias(name)), \
        ends[-1] if ends else 0

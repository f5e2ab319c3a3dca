"""Document tables, keys for their rows, and joins of rows with their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = ["_row_key", "_text_key"]
LARGE_GROUPS = 1000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``ROW``, equal for rows equal in id and text.
    Unlike an id they are never null, and tell rows that repeat an id apart."""
    return docs.withColumns({ROW[0]: F.xxhash64("doc_id", "text"),
                             ROW[1]: F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row for each group,
    with its number of rows in ``size``.

    Groups of more than a thousandth of all rows, of which there are fewer than a
    thousand, are copied to the rows, so that no task receives all rows of one.  Both
    inputs are read twice, so they should be stored or cheap to compute.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_GROUPS > total
    large = F.broadcast(groups.where(is_large))
    return rows.join(large, keys).unionByName(
        rows.join(F.broadcast(groups.where(is_large).select(*keys)), keys, "left_anti")
        .join(groups.where(~is_large), keys))

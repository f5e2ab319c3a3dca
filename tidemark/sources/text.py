"""Folders of text files as ``(file, line_no, line)`` rows.

Spark splits large text files into blocks read by different tasks, and the
line reader does not number lines.  Numbering stays distributed: each row is
tagged with its file and block (from the hidden ``_metadata`` column) and an
id that rises by one per row inside a task, so a row's place in its block is
``id - first id of the block``.  A small table of per-block line counts gives
each block's first line number by a running sum over the blocks of a file.
No file is ever read by a single task as a whole.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES = "file string, line_no bigint, line string"
TEXT_SCHEMA = "value string"


def _path_of(uri: str) -> str:
    parsed = urlparse(uri)
    return unquote(parsed.path) if parsed.scheme else os.path.abspath(uri)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: ``file`` (path relative to
    the folder), ``line_no`` (1-based) and ``line`` without its ``\\n``.

    Only ``\\n`` ends a line; carriage returns, white space, empty lines and
    non-ASCII text are kept.
    """
    raw = (spark.read.format("text").schema(TEXT_SCHEMA).option("lineSep", "\n")
           .option("recursiveFileLookup", "true").load(folder))
    tagged = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    blocks = tagged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("_path", "_block", "_first",
                           F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = tagged.join(blocks, ["_path", "_block"])
    prefix = _path_of(folder).rstrip("/") + "/"
    # The path is URI-encoded; a literal '+' must survive the decoding.
    path = "url_decode(replace(parse_url(_path, 'PATH'), '+', '%2B'))"
    rel = F.expr(f"substring({path}, {len(prefix) + 1})")
    return numbered.select(
        rel.alias("file"),
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line")

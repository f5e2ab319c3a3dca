"""Tokenising text lines and counting words, in total and as a running count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import split_dropping_trailing
from tidemark.operators.scan import ordered_scan, running_count

# Lines per chunk of a file when a running count is split for parallelism.
LINES_PER_CHUNK = 64
CHUNKS_PER_GROUP = 1024


def tokenize(df: DataFrame, delimiter: str = ",", line: str = "line") -> DataFrame:
    """One row per token with its 0-based ``pos``; the other columns are kept.

    Splits at every ``delimiter``; trailing empty tokens are dropped, an empty
    line gives one empty token and a line of delimiters gives none.  Tokens
    keep case, spaces and characters exactly.
    """
    tokens = split_dropping_trailing(F.col(line), delimiter)
    return (df.select("*", F.posexplode(tokens).alias("pos", "word"))
            .drop(line).withColumn("pos", F.col("pos").cast("int")))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct word (partial counts are combined before the
    shuffle, so a very frequent word costs one row per task)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """For every token in stream order (``file``, ``line_no``, ``pos``), the
    number of occurrences of its word so far, this one included.

    A frequent word is split into chunks of consecutive lines of a file, and the
    chunks into groups, so its count is computed in parallel however often it occurs
    (see :mod:`tidemark.operators.scan`).
    """
    chunk = F.struct(F.col("file"), F.expr(f"line_no div {lines_per_chunk}").alias("part"))
    group = F.struct(F.col("chunk.file"), F.expr(f"chunk.part div {CHUNKS_PER_GROUP}"))
    return ordered_scan(tokens, ["word"], ["file", "line_no", "pos"], chunk,
                        {"count": running_count()}, coarse=group)

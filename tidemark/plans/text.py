"""Jobs over lines of text files: tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import text
from tidemark.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    # (file, line_no) identifies a line and no line is stored twice.
    return read_table(spark, root, "text_lines")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated tokens of every line with their positions."""
    return text.tokenize(_lines(spark, root)).select("file", "line_no", "pos", "word")


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every comma-separated word across all files."""
    return text.word_count(text.tokenize(_lines(spark, root).select("line")))


def word_count_space_split(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word when lines split on a single space."""
    return text.word_count(text.tokenize(_lines(spark, root).select("line"), " "))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """For every word occurrence in stream order, the count so far."""
    tokens = text.tokenize(_lines(spark, root))
    return text.running_word_count(tokens).select("file", "line_no", "pos", "word", "count")

"""From raw documents to packed token ids, in five stages.

Each stage is a function of ``(spark, docs, folder)``.  It works on all documents
that the one before it kept; ``folder`` holds the other tables.  All but the last
return the columns of ``docs``.  Stages tell rows apart by id and text, so null
and repeated ids are handled like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, mixing, near_duplicates, packing
from tidemark.llm.queries import word_count
from tidemark.llm.store import ROW, read, with_row_keys
from tidemark.session import stored

# Text in a known language falls into phrases of several characters, text in an unknown
# script into single ones.
SHORTEST_PHRASE = 1.5
LEAKS_IN_MEMORY = 1_000_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without letters and those in none of the languages that
    ``lang`` names."""
    found = language.identify(docs, language.train(docs), ("_lang", "_margin", "_phrase"))
    return found.where((F.col("_lang") != language.UNKNOWN) & (F.col("_phrase") >= SHORTEST_PHRASE)) \
        .select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = with_row_keys(docs)
    kept = near_duplicates.near_duplicates(rows, carry=tuple(ROW)).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").dropDuplicates(ROW).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = with_row_keys(docs)
    leaks = stored(decontamination.contaminated(rows, read(spark, folder, "benchmark"), tuple(ROW))
                   .select(ROW).distinct(), "leaks")
    if leaks.count() <= LEAKS_IN_MEMORY:
        leaks = F.broadcast(leaks)
    return rows.join(leaks, ROW, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their weights.

    A document is returned as often as the mixture takes it, to the nearest whole copy.
    """
    rows = with_row_keys(docs)
    taken = mixing.mix(rows.select("doc_id", "source", word_count().alias("size"), *ROW),
                       weights=(3, 1, 2), share=1.5)
    copies = taken.where("size > 0").groupBy(ROW) \
        .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")) \
        .where("_copies > 0")
    return rows.dropDuplicates(ROW).join(copies, ROW) \
        .select(*docs.columns, F.expr("explode(array_repeat(0, _copies))").alias("_copy")) \
        .select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in rows of 2,048."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read back."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

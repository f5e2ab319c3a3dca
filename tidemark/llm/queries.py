"""The corpus jobs: each reads its table of a folder and runs one operator over
all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination, fingerprint_trees, language, language_model, mixing, packing, periodic_runs,
    sharding, simhash, toxicity, warc, whitening)
from tidemark.llm import near_duplicates as near
from tidemark.llm.store import read
from tidemark.session import new_path


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles are 85% alike."""
    return near.near_duplicates(read(spark, folder, "documents"), shingle=3, similarity=0.85)


def _fold(count: int) -> Column:
    """The fold of a document: its id's CRC-32 modulo ``count``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return decontamination.contaminated(read(spark, folder, "documents"),
                                        read(spark, folder, "benchmark"))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document enters a mixture of 1.5 times all words, with
    sources weighing 3, 1, 2 in turn."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5) \
        .select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in rows of 2,048."""
    return packing.pack_documents(read(spark, folder, "documents"), packing.default_vocabulary())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two labelled folds of three."""
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    model = toxicity.train(docs.where("not held_out"), read(spark, folder, "labels"))
    return toxicity.score(docs.select("doc_id", "held_out", "text"), model)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffle into 16 equal shards."""
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(rows, ["doc_id", "text_crc32", "size"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from web archives written for it."""
    path = new_path(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    number = "cast(nullif(split({}, ':')[2], '') as long)"
    return warc.read_archives(spark, path).select(
        F.expr(number.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.expr(number.format("refers_to")).alias("refers_to"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how it stands up to an edit."""
    return simhash.edit_report(read(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a network trained on all of them."""
    docs = read(spark, folder, "documents")
    return language_model.score(docs, language_model.train(docs))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often words of each text of ``docs (doc_id, text)`` come back at a fixed
    distance, its longest such run, and digests of all runs and of the text without them."""
    longest = F.expr("array_max(transform(runs, r -> named_struct('length', r.length, 'start', -r.start, "
                     "'period', -r.period)))")
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return periodic_runs.find_runs(docs, ["doc_id"]).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.expr(listed).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, on a grid of 64 steps to the
    unit that begins 1,000,000 steps below zero, so that usual entries are positive."""
    on_grid = "transform(embedding, c -> floor(64 * cast(c as double)) + 1000000L)"
    finite = "forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('Infinity'))"
    rows = read(spark, folder, "embeddings").where(finite).select("vec_id", F.expr(on_grid).alias("vector"))
    white, fit, error = whitening.whiten(rows, ["vec_id"], components=16)
    shares = [float(v / fit.total) for v in fit.variances] if fit else []
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation", "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose fingerprints of four-word phrases differ in four bits or fewer."""
    found = fingerprint_trees.near_duplicates(read(spark, folder, "documents"), ["doc_id"])
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

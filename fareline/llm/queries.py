"""One function per operator of this package: f(spark, folder) applies it to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (decontamination, language, line_dedup, near_dedup, packing, periodic_runs, piece_sampling, quality,
                          substring_dedup, suffix_dedup, url_rules, vector_search, whitening)

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def exact_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best vectors by integer inner product for every 50th vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.quantise("embedding").alias("terms"))
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    return quality.ledger(_table(spark, folder, "documents")).select(
        "*", (~quality.passes(quality.POLICIES["base"])).alias("base_failed"), quality.passes(quality.POLICIES["v1"]).alias("kept"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of what is left without lines of 10 or more documents."""
    return line_dedup.drop_frequent_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = language.held_out(F.col("doc_id"))
    prototypes = language.learn_prototypes(documents.filter(~held_out))
    return language.identify_languages(documents.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and a digest of the words left after earlier documents' passages go."""
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")), "[ \\t-\\r]+", " ")
    return (substring_dedup.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", words.alias("kept"))
            .select("doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256")))


def long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that occurs again, with its other place."""
    return suffix_dedup.repeated_passages(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles or more."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words_each=2)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different random segmentations of every document into subword pieces, and a digest of the text they spell."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = piece_sampling.sample_segmentations(_table(spark, folder, "documents"), model, decode=True)
    return samples.select(*(c for c in samples.columns if c != "text"), _sha256("text").alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 8 strongest whitened components of every vector, one row each, with what they explain."""
    terms = F.transform(vector_search.quantise("embedding", 1024), lambda x: x + 100_000)
    found = whitening.whiten(_table(spark, folder, "embeddings").select("vec_id", terms.alias("terms")), 8)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("_at", "_part")
    return (found.select("vec_id", "n", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), parts, "identity_error")
            .select("vec_id", (F.col("_at") + 1).alias("component"), "n", "deviation", "_part.whitened", "_part.explained", "identity_error"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a 10-word phrase of a benchmark item, and a digest of those items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_item_ids").cast("long").alias("n_near_items"))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """The run of every document that repeats most often, and digests of all its runs and of the text without the repeats."""
    times = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
                                                   r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(times).alias("_top"),
                         F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), _sha256("text").alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "_top.start", "_top.length", "_top.period",
                    F.expr("1000 * _top.length DIV _top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))

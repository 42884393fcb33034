"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table that is written to the shared folder
and read again as the next stage's documents.  All but the last keep the columns of the input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.language import UNKNOWN, identify_languages, learn_prototypes
from fareline.llm.line_dedup import drop_frequent_lines
from fareline.llm.near_dedup import near_duplicates
from fareline.llm.packing import pack_documents
from fareline.llm.substring_dedup import remove_repeated_passages
from fareline.llm.tables import keep, left_join

PASSAGE_WORDS = 50


def _as_before(documents: DataFrame, like: DataFrame) -> DataFrame:
    """The input's columns, with the character count of the new text where there is such a column."""
    if "n_chars" in like.columns:
        documents = documents.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return documents.select(*like.columns)


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, each with a ``lang``; those without a text or a letter go.

    A missing ``lang`` is filled with the language found; given ones stay.  Where no document has a label
    to learn from, all with a letter stay as they are.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    own = {name: f"_own_{name}" for name in ("lang_pred", "score") if name in docs.columns}
    found = identify_languages(docs.withColumnsRenamed(own), prototypes).filter(F.col("lang_pred") != UNKNOWN)
    return (found.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score")
            .withColumnsRenamed({there: name for name, there in own.items()}).select(*docs.columns))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents hold.

    Near copies count as one document: one of them is to stay, and it needs its lines.
    """
    return _as_before(drop_frequent_lines(docs, groups=keep(near_duplicates(docs))), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    kept = near_duplicates(docs).filter("kept").select("doc_id", F.lit(True).alias("_first")).distinct()
    return left_join(docs, kept, "doc_id").filter("_first").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds."""
    return _as_before(remove_repeated_passages(docs, PASSAGE_WORDS), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", with_known_language),
    ("line deduplication", without_shared_lines),
    ("near-duplicate removal", without_near_copies),
    ("passage deduplication", without_repeated_passages),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, folder))
    return docs

"""Prepares the ``documents`` table for training: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, tables_dir) and works on all rows that the one before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.digest_index import DigestIndex, drop_copies
from tierflow.llm.jaccard_join import drop_similar
from tierflow.llm.language import fit_languages, identify_languages
from tierflow.llm.packing import pack_documents
from tierflow.llm.secret_scan import fit_secret_tagger, redact_secrets
from tierflow.llm.text import read_documents
from tierflow.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts without a letter and texts that fit none of the languages.

    Languages are learned from the labelled rows. Without any, only the first rule applies.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), docs["text"].alias("text"))
    return identify_languages(rows, model).where("known").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts equal but for the case of A-Z, keeps the row with the largest doc_id."""
    return drop_copies(docs, DigestIndex(spark, f"pipeline_digests_{uuid.uuid4().hex[:12]}"), "pipeline")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by 80% common five-word shingles, keeps the one with the least doc_id."""
    return drop_similar(docs, words=5, part=80, whole=100)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the text and keeps every document; n_chars follows the new text."""
    masked = redact_secrets(docs, fit_secret_tagger(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into 2,048-token training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("similar documents", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, writing each result below the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, as a table on shared storage,
and returns a DataFrame: the documents it keeps, with the same columns, and from the last
stage their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import bpe, jobs, language, mixing, simhash, toxicity
from restock.llm.tokenizer_file import WordTokenizer
from restock.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told: null texts and texts without a letter."""
    return docs.where(language.language(jobs.language_model(spark, sf_dir))["lang"] != language.UNDETERMINED)


def leave_out_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic. Null and empty texts have no evidence against them and stay."""
    return docs.where(toxicity.toxicity(jobs.toxicity_model(spark, sf_dir)) < jobs.TOXIC_FROM)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates, keep the document with the smallest id; texts without words, null ones too, are copies of each other."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch, and so every file, mixes the sources to their weights.

    Every document has a place whatever its text, and a null source is a source of its own.
    """
    return mixing.mixed(docs, mixing.tempered_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``token_ids`` and ``n_tokens`` of every document; null and empty texts have no tokens."""
    encoded = bpe.encoded_rows(docs.select("doc_id", "source", "text"), WordTokenizer.read())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", leave_out_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("BPE tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table; each result is stored under the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

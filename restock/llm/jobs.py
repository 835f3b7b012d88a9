"""The operators applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import (bpe, embedding_dedup, language, license_scan, license_templates, mixing, neighbours, simhash,
                         token_counts, toxicity, url_filter, vector_codes)
from restock.llm.splits import is_held_out
from restock.llm.tokenizer_file import WordTokenizer
from restock.sources.tables import read_table

TOXIC_FROM = 0.3
URL_RULES = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"),
             url_filter.Rule("block", "example.org/en/1"), url_filter.Rule("allow", "com/fr/"),
             url_filter.Rule("block", "com/de/")]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix whose weights lift the small sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_positions(docs, mixing.tempered_weights(docs))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four bits apart."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 100 = 0"), neighbours=10, factor=1.2)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_dedup.similar_vectors(read_table(spark, tables_dir, "embeddings"), similarity=0.95)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The model learned from all labelled documents that aren't held out."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.fit_toxicity(documents, labels.where(~is_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document's whole text; from a score of 0.3 a document counts as toxic."""
    score = toxicity.toxicity(toxicity_model(spark, tables_dir))
    return (read_table(spark, tables_dir, "documents").select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and ``n_tokens`` of every document by greedy longest match."""
    count = token_counts.token_count(F.col("text"), WordTokenizer.read())
    return read_table(spark, tables_dir, "documents").select("doc_id", "source", count.alias("n_tokens"))


def document_encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    both = bpe.encoded_and_decoded(F.col("text"), WordTokenizer.read()).alias("both")
    return (read_table(spark, tables_dir, "documents").select("doc_id", both)
            .select("doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("both.ids", " "), 256).alias("ids_sha256"),
                    F.sha2("both.text", 256).alias("decoded_sha256")))


def language_model(spark: SparkSession, tables_dir: str) -> language.LanguageModel:
    """The model learned from the documents that aren't held out."""
    return language.fit_language(read_table(spark, tables_dir, "documents").where(~is_held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document's whole text and the share of its words in it."""
    found = language.language(language_model(spark, tables_dir))
    return (read_table(spark, tables_dir, "documents").select("doc_id", is_held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, by the URL rules and, where none fits, by trees fitted to them."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of sixteen parts, two hex digits each, with its error and its label's."""
    found = vector_codes.compressed(read_table(spark, tables_dir, "embeddings"), parts=16, size=64, rounds=2)
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return found.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", "codebooks_sha256")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording in every document's whole text: names of the commonest licenses, and labels of all wording found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the names only. ``score`` is
    the share of a text's words that belong to license wording.
    """
    templates = license_scan.LicenseTemplates([*license_templates.NAMES, *license_templates.TEMPLATES])
    found = license_scan.license_places(F.col("text"), templates).alias("found")
    named = F.filter("found.places", lambda place: place["template"] < len(license_templates.NAMES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return (read_table(spark, tables_dir, "documents").select("doc_id", found).withColumn("named", named)
            .select("doc_id", F.col("found.n_words").alias("n_words"), F.size("named").cast("long").alias("n_base"),
                    F.array_min("named.first").alias("first_word"), F.array_max("named.first").alias("last_word"),
                    labels(F.col("named")).alias("base_labels"), labels(F.col("found.places")).alias("labels"),
                    F.coalesce(F.try_divide("found.n_covered", "found.n_words"), F.lit(0.0)).alias("score")))

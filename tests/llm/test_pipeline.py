"""The corpus pipeline and the jobs on a small made-up folder of tables."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from restock.llm import jobs

EN = "the and with this from they would there about which market river bread".split()
DE = "der und nicht auch werden eine über wird sich noch straße brücke".split()
COPIES, TOXIC, NO_LETTERS = range(400, 405), range(0, 300, 5), {405: None, 406: "", 407: "12 34 !"}


def text_of(number):
    random = np.random.default_rng(number)
    words = list(random.choice(DE if number % 2 else EN, 60))
    # "grubnak" and "zwolter" are made-up insults.
    return " ".join(words + (["grubnak", "zwolter", "grubnak"] if number in TOXIC else []))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text_of(i), "de" if i % 2 else "en", f"s{i % 3}") for i in range(300)]
    rows += [(i, text_of(1), "de", None) for i in COPIES] + [(i, text, None, "s1") for i, text in NO_LETTERS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def held_out(number):
    return crc32(str(number).encode()) % 4 == 2


def test_every_stage_takes_out_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everything = {row.doc_id for row in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)

    def kept(name, given):
        found = stages[name](spark, given, tables)
        assert found.columns == docs.columns
        return {row.doc_id for row in found.collect()}

    assert kept("language ID", docs) == everything - set(NO_LETTERS)
    assert kept("toxicity", docs) == everything - set(TOXIC)
    unlike = kept("near duplicates", docs)
    assert not unlike & set(COPIES) and 1 in unlike and len(unlike & set(NO_LETTERS)) == 2  # "12 34 !" is a text of its own
    assert kept("source mix", docs) == everything


def test_the_whole_pipeline_returns_tokens(spark, tables):
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert set(found) == set(range(300)) - set(TOXIC)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for number in (1, 2, 299):
        assert found[number].token_ids == library.encode(text_of(number), add_special_tokens=False).ids
        assert found[number].n_tokens == len(found[number].token_ids)


def test_jobs_hold_out_a_quarter_and_apply_their_thresholds(spark, tables):
    toxic = {row.doc_id: row for row in jobs.document_toxicity(spark, tables).collect()}
    assert all(row.held_out == held_out(i) and row.predicted == int(row.score >= 0.3) for i, row in toxic.items())
    assert {i for i, row in toxic.items() if row.predicted} == set(TOXIC)
    languages = {row.doc_id: row for row in jobs.document_languages(spark, tables).collect()}
    assert all(languages[i].lang_pred == ("de" if i % 2 else "en") and languages[i].held_out == held_out(i) for i in range(300))
    assert {languages[i].lang_pred for i in NO_LETTERS} == {"und"}
    groups = {row.doc_id: row.component_id for row in jobs.document_fingerprint_groups(spark, tables).collect()}
    assert {groups[i] for i in COPIES} == {1} and groups[405] == groups[406] == 405
    assert jobs.source_mix(spark, tables).select(F.countDistinct("mix_position")).first()[0] == len(toxic)

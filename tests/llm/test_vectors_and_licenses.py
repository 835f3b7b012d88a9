"""Hard negatives, vector codes and license scans on small made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from restock.llm import hard_negatives, jobs, license_scan, license_templates, vector_codes

VECTORS = "vec_id long, label int, embedding array<float>"


def random_vectors(count, length=16, seed=0):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(5, length))
    return [(i, int(random.integers(0, 4)), [float(x) for x in np.float32(centres[i % 5] + random.normal(size=length) * 0.4) / 4])
            for i in range(count)]


ODD_VECTORS = [(900, None, [0.5] * 16), (901, 1, None), (902, 1, []), (903, 1, [None] + [0.1] * 15),
               (904, 1, [float("nan")] + [0.1] * 15), (905, 1, [float("inf")] + [0.1] * 15)]


def brute_hard_negatives(rows, anchors, positives=5, negatives=10):
    steps = {i: np.floor(256 * np.array(vector, dtype=float)).astype(int) for i, _, vector in rows}
    label = {i: own for i, own, _ in rows}
    found = set()
    for a in anchors:
        score = {i: int(steps[i] @ steps[a]) for i in steps}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[a] and i != a][:positives]:
            fitting = [i for i in ranked if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fitting[:negatives], 1)}
    return found


@pytest.mark.parametrize("shard_rows", [(8_192, 131_072), (40, 60)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rows = random_vectors(400)
    rows += [(500 + i, i % 2, rows[0][2]) for i in range(30)] + [(600, 0, [0.0] * 16), (601, 9, rows[5][2])]  # ties, no partner
    table = spark.createDataFrame([*rows, *rows[:50], *ODD_VECTORS, (None, 1, [0.1] * 16), (906, 1, [0.5] * 3)], VECTORS)
    found = hard_negatives.hard_negatives(table.withColumn("steps", F.lit("x")).withColumn("anchor", F.lit(1)), F.col("vec_id") % 20 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    taken = [tuple(row) for row in found.collect()]
    expected = brute_hard_negatives(rows, [i for i, _, _ in rows if i % 20 == 0])
    assert len(taken) == len(expected) > 500
    assert set(taken) == expected


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [0.5, 0.5])], VECTORS)
    assert hard_negatives.hard_negatives(alone, F.lit(True)).count() == 0


def test_a_scan_reads_few_columns_for_rows_that_cannot_win():
    random = np.random.default_rng(3)
    steps = [*random.integers(-9, 10, (500, 64)), *random.integers(90, 110, (5, 64))]
    shard = hard_negatives.Shard(pa.table({"vec_id": np.arange(505), "label": np.zeros(505, int), "steps": [list(s) for s in steps]}))
    seen = []

    def possible(least, most):
        seen.append(len(least))
        return most >= hard_negatives._at_rank(least, 5)

    found, _ = shard.scan(np.full(64, 100.0), slice(0, 505), np.ones(505, bool), possible)
    assert sorted(found) == [500, 501, 502, 503, 504]
    assert seen[0] == 505 and seen[-1] == 5


def brute_codes(rows, parts, size, rounds):
    rows = sorted(rows)
    points = np.array([np.floor(256 * np.array(vector, dtype=float)) for _, _, vector in rows]).astype(int).reshape(len(rows), parts, -1)
    books = points[:size].transpose(1, 0, 2).copy()

    def assign():
        away = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for part in range(parts):
            for entry in set(codes[:, part]):
                books[part, entry] = points[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    codes, errors = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = [label for _, label, _ in rows]
    return sorted((i, list(code), int(error), int(errors[[own == label for own in labels]].sum()), digest)
                  for (i, label, _), code, error in zip(rows, codes, errors))


@pytest.mark.parametrize("count, size", [(700, 16), (9, 16)])
def test_codes_equal_brute_force(spark, count, size):
    rows = random_vectors(count, seed=4)
    rows += [(1000 + i, 7, rows[2][2]) for i in range(20)] + [(1100, 7, [0.0] * 16), (1101, 7, [-300.0] * 16)]
    table = spark.createDataFrame([*rows, *ODD_VECTORS[1:]], VECTORS).withColumn("codes", F.lit("x"))
    found = vector_codes.compressed(table.repartition(5), parts=4, size=size)
    assert sorted(tuple(row) for row in found.collect()) == brute_codes(rows, 4, size, 2)


def test_rows_without_a_label_share_an_error(spark):
    rows = [(i, None if i % 2 else 1, vector) for i, _, vector in random_vectors(90)]
    found = vector_codes.compressed(spark.createDataFrame(rows, VECTORS), parts=4, size=8).collect()
    for odd in (0, 1):
        own = [row for row in found if row.vec_id % 2 == odd]
        assert {row.label_error for row in own} == {sum(row.error for row in own)}
    assert vector_codes.compressed(spark.createDataFrame([], VECTORS)).count() == 0


def test_only_a_few_entries_are_compared_exactly():
    random = np.random.default_rng(5)
    search = vector_codes.BoxedSearch(random.integers(-150, 150, (64, 4)))
    parts = random.integers(-150, 150, (3000, 4))
    code, away = search.nearest(parts)
    exact = ((parts[:, None] - search.entries) ** 2).sum(axis=2)
    assert (code == exact.argmin(axis=1)).all() and (away == exact.min(axis=1)).all()
    assert np.mean([len(entries) for entries in search.known.values()]) < 16


def scanned(spark, texts, templates):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit("x"))
    column = license_scan.license_places(F.col("text"), license_scan.LicenseTemplates(templates))
    return [row.at for row in table.select("doc_id", column.alias("at")).orderBy("doc_id").collect()]


def test_optional_and_replaceable_regions(spark):
    templates = [("a", "use <<beginOptional>>of <<var;match=this work|it>><<endOptional>> is free <<var;words=2>> for all")]
    texts = ["Use is free for all", "USE, of it, is free: for all!", "use of this work is free as air for all", "use of is free for all",
             "use is free as the air above for all", "use is free", "use use is free for all for all", None, "", "free"]
    found = scanned(spark, texts, templates)
    assert [[(place.first, place.last) for place in row.places] for row in found] == [
        [(0, 4)], [(0, 6)], [(0, 9)], [], [], [], [(1, 7)], [], [], []]
    assert [row.n_words for row in found][-3:] == [0, 0, 1]
    assert found[6].n_covered == 7


def test_every_template_accepts_its_own_wording(spark):
    def own(template):
        text = re.sub(r"<<var;match=([^|>]*)[^>]*>>", r"\1", template)
        return re.sub(r"<<[^>]*>>", " ", text)

    texts = [f"Before. {own(template)} after" for _, template in license_templates.TEMPLATES]
    short = [re.sub(r"<<beginOptional>>[^<]*<<endOptional>>", " ", template) for _, template in license_templates.TEMPLATES]
    found = scanned(spark, texts + [f"x {own(text)}" for text in short], license_templates.TEMPLATES)
    for i, row in enumerate(found):
        assert i % len(texts) in {place.template for place in row.places}, (texts + short)[i]


@pytest.mark.parametrize("template", ["<<beginOptional>>a", "a<<endOptional>>", "<<var;words=3>> a", "a <<what>>", "<<beginOptional>>a<<endOptional>>"])
def test_templates_that_make_no_sense_fail(template):
    with pytest.raises(ValueError):
        license_scan.LicenseTemplates([("x", template)])


def test_license_names_in_documents(spark, scratch):
    texts = ["MIT License, mit-license; the GNU General  Public License", "mit licensed", "É mit license ²", None, "",
             "apache license " * 40_000, "Licensed under CC BY-NC 4.0."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = [tuple(row) for row in jobs.document_licenses(spark, scratch).orderBy("doc_id").collect()]
    assert [row[:6] for row in found] == [
        (0, 9, 3, 0, 6, "gpl,mit"), (1, 2, 0, None, None, ""), (2, 4, 1, 1, 1, "mit"), (3, 0, 0, None, None, ""),
        (4, 0, 0, None, None, ""), (5, 80_000, 40_000, 0, 79_998, "apache"), (6, 7, 0, None, None, "")]
    assert [row[6] for row in found] == ["gpl,mit", "", "mit", "", "", "apache", "cc-by-nc"]
    assert found[5][7] == 1.0 and found[1][7] == 0.0

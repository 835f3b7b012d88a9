"""The text-preparation operators on small made-up rows, against brute-force versions."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from restock.llm import bpe, embedding_dedup, language, mixing, neighbours, simhash, token_counts, toxicity, url_filter, warc_audit
from restock.llm.components import connected_components
from restock.llm.tokenizer_file import WordTokenizer
from restock.llm.words import WordCache

WORDS = "the market opens when a river of bread and paper moves under old stone bridges toward winter light".split()


def documents(spark, rows, more=""):
    schema = "doc_id long, text string, lang string, source string" + more
    return spark.createDataFrame([(*row, *[None] * (4 - len(row)), *["x"] * more.count(",")) for row in rows], schema)


def sentence(seed, length=40):
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS, length)) + f" {seed}"


def smallest_reachable(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = connected_components(spark.createDataFrame([*links, *links, (None, 3)], "a long, b long"))
    nodes = {i for link in links for i in link}
    assert {(r.node, r.component) for r in found.collect()} == set(smallest_reachable(nodes, links).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_fingerprint(text):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\x0b", " ").replace("\x0c", " ")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = [sentence(i, 60) for i in range(60)]
    near = [text.replace(" the ", " THE ", 1) + (" end" if i % 2 else "") for i, text in enumerate(base)]
    rows = list(enumerate([*base, *near, None, "", " \t\n", "one", "One", "Ünï\xa0x É", *[base[0]] * 20, "long " * 30_000]))
    docs = documents(spark, [*rows, (None, base[3])], ", fingerprint string, component_id string")
    found = simhash.near_duplicates(docs).collect()
    prints = {i: brute_fingerprint(text) for i, text in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = smallest_reachable(prints, linked)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    kept = simhash.keep_one_of_each_group(docs.union(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(expected.values()))


def test_every_pair_within_the_limit_meets_at_an_anchor(spark):
    random = np.random.default_rng(1)
    pairs = []
    for _ in range(300):
        value = int(random.integers(0, 1 << 63)) * 2 + 1
        flipped = value
        for bit in random.choice(64, random.integers(0, 6), replace=False):
            flipped ^= 1 << int(bit)
        pairs.append([v - (1 << 64) if v >= 1 << 63 else v for v in (value, flipped)])
    meets = F.arrays_overlap(simhash._anchors(F.col("a")), simhash._anchors(F.col("b")))
    assert spark.createDataFrame(pairs, "a long, b long").where(~meets).count() == 0


def strayed(placed, weights, block_rows):
    """The most blocks by which a source is ahead of or behind its weight, until the first one is used up."""
    slots, total = {}, sum(weights.values())
    for row in placed:
        slots.setdefault(row.source, set()).add(row.mix_position // block_rows)
    end = min(max(own) for own in slots.values()) + 1
    assert sorted(slot for own in slots.values() for slot in own if slot < end) == list(range(end))
    most = 0
    for source, own in slots.items():
        for number, slot in enumerate(sorted(s for s in own if s < end)):
            due = weights[source] / total
            most = max(most, abs(number - due * slot), abs(number + 1 - due * (slot + 1)))
    return most


def test_mix_stays_within_a_block_of_the_weights(spark):
    sizes = {"a": 3000, "b": 1500, "c": 700, None: 800}
    rows = [(i, None, None, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = documents(spark, rows, ", mix_block string, id string")
    weights = spark.createDataFrame([(s, float(n)) for s, n in sizes.items()] + [("gone", 0.0), ("odd", None)], "source string, weight double")
    found = mixing.mix_positions(docs, weights, block_rows=10).collect()
    assert len(found) == len({r.mix_position for r in found}) == len(rows)
    assert strayed(found, sizes, 10) < 1
    assert sorted(r.doc_id for r in mixing.mixed(docs, weights).collect()) == list(range(len(rows)))
    assert mixing.mix_positions(docs.limit(0), weights).count() == 0


@pytest.mark.parametrize("weights", [[1.0, 2.0, 3.5, 0.07], [1.0] * 7 + [5.3, 0.01], [0.01, 1.0, 1.02, 2.04, 3.07, 5.1], [3.0]])
def test_stretches_dealt_apart_equal_one_schedule(spark, monkeypatch, weights):
    monkeypatch.setattr(mixing, "DEALT_SLOTS", 50)
    shares = mixing.source_shares(spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "source string, weight double"))
    whole = {row.id: row.share for row in shares.collect()}
    total = sum(whole.values())
    blocks = spark.createDataFrame([(len(weights) - 1, 1500)], "id int, n_blocks long")
    found = mixing.block_slots(shares, blocks).orderBy("slot").collect()
    done = dict.fromkeys(whole, 0)
    for slot, row in enumerate(found):
        released = [i for i in done if done[i] * total // whole[i] <= slot]
        deadline, first = min((-(-(done[i] + 1) * total // whole[i]), i) for i in released)
        assert tuple(row) == (first, done[first], slot) and slot < deadline
        done[first] += 1
    assert done[len(weights) - 1] >= 1500


@pytest.mark.parametrize("weights, blocks", [({"big": 9.5} | {str(i): 1.0 for i in range(19)}, 1),
                                             ({"big": 350.0} | {str(i): 1.0 for i in range(700)}, 1),
                                             ({"a": 1000.0, "b": 777.7, "rare": 0.09}, 1), ({"alone": 3.0}, 1),
                                             # A twelfth and a sixth, but for the rounding of binary fractions.
                                             ({"a": 0.01, "b": 1.0, "c": 1.02, "d": 2.04, "e": 3.07, "f": 5.1}, 1 + 1e-9)])
def test_mix_follows_exact_weights_of_any_number_of_sources(spark, weights, blocks):
    total = sum(weights.values())
    docs = spark.createDataFrame([(s, int(40_000 * w / total) + 1) for s, w in weights.items()], "source string, n int")
    docs = docs.selectExpr("source", "explode(sequence(1, n)) AS doc_id")
    found = mixing.mix_positions(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), block_rows=1)
    assert strayed(found.collect(), weights, 1) < blocks


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows],
                                 "vec_id long, embedding array<float>")


ODD_VECTORS = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0, 2.0]),
               (906, [float("inf")] + [1.0] * 7)]


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 200)
    points = np.random.default_rng(3).standard_normal((500, 8)).astype(np.float32)
    points[100:160] = points[100]
    rows = vectors(spark, [*enumerate(points), *ODD_VECTORS])
    found = neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), neighbours=10).collect()
    exact = points.astype(float)
    for query in range(0, 500, 50):
        away = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        order = np.lexsort((np.arange(500), away))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [m[1] for m in mine] == order.tolist()
        assert np.allclose([m[2] for m in mine], away[order], atol=1e-12)
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 20)
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, 8))
    points = np.concatenate([centres, centres[:20] + random.normal(0, 0.15, (20, 8)), np.repeat(centres[:1], 30, axis=0),
                             centres[1] + random.normal(0, 0.05, (80, 8))]).astype(np.float32)
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(vectors(spark, [*enumerate(points), *ODD_VECTORS]), miss=1e-9).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = smallest_reachable(range(len(points)), zip(*np.nonzero(near)))
    for i in range(len(points)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, component[i], component[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in ODD_VECTORS)


ODD_TEXTS = ["", "  ", None, "Hello's WORLD it'll 12345 ½²", "x\u0301é ΣΟΦΟΣ İstanbul", "\x1c\x1d a\x1fb \x85 q\xa0z",
             "a<|endoftext|>B <|startoftext|> c<|END|>", "a <|ENDOFTEXT|> <|EndOfText|>b", "你好 😀👍🏽 \u200b x", "a" * 20_000, "don'T we'VE 'S"]


def test_encoding_equals_the_library_and_round_trips(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer = WordTokenizer.read()
    docs = documents(spark, list(enumerate([*ODD_TEXTS, *map(sentence, range(20))])))
    ids = docs.select("text", bpe.encoded(F.col("text"), tokenizer).alias("ids"),
                      bpe.encoded_and_decoded(F.col("text"), tokenizer).alias("both"))
    for row in ids.withColumn("decoded", bpe.decoded(F.col("ids"), tokenizer)).collect():
        assert row.both == (row.ids, row.decoded)
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_encoded_rows_keep_their_columns_and_ids(spark):
    docs = documents(spark, list(enumerate([*ODD_TEXTS, *map(sentence, range(600))]))).coalesce(1)
    expected = docs.withColumn("token_ids", bpe.encoded(F.col("text"), WordTokenizer.read())).drop("text")
    found = bpe.encoded_rows(docs, WordTokenizer.read())
    assert found.columns == expected.columns
    assert sorted(found.collect()) == sorted(expected.collect())


def test_encoding_holds_the_ids_of_its_texts_once():
    encode = bpe._encoder(WordTokenizer.read())
    texts = pa.array(["one two three four " * 500] * 1000)
    encode(texts[:1])
    tracemalloc.start()
    ids = encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids.flatten()) == 2_000_000
    assert peak < 1.5 * ids.nbytes


def test_decoding_passes_over_unknown_ids(spark):
    rows = spark.createDataFrame([(1, [0, 999_999, -5, None, 1]), (2, None), (3, []), (4, [2])], "n int, ids array<int>")
    found = rows.orderBy("n").select(bpe.decoded(F.col("ids"), WordTokenizer.read())).collect()
    assert [row[0] for row in found] == ["! \"", None, "", "#"]


def greedy_count(letters, vocabulary):
    count = at = 0
    while at < len(letters):
        size = next((n for n in range(len(letters) - at, 0, -1) if tuple(letters[at:at + n]) in vocabulary), None)
        if size is None:
            return None
        at, count = at + size, count + 1
    return count


def test_longest_match_counts_equal_a_greedy_split(spark):
    random = np.random.default_rng(5)
    for _ in range(200):
        vocabulary = {tuple(random.choice(list("abc"), random.integers(1, 6))) for _ in range(random.integers(1, 12))}
        automaton = token_counts.LongestMatch([list(token) for token in vocabulary])
        for _ in range(20):
            letters = list(random.choice(list("abc"), random.integers(0, 14)))
            assert automaton.count(letters) == greedy_count(letters, vocabulary)
    docs = documents(spark, list(enumerate(ODD_TEXTS)))
    counts = [r[0] for r in docs.orderBy("doc_id").select(token_counts.token_count(F.col("text"), WordTokenizer.read())).collect()]
    assert counts[:3] == [0, 0, 0] and all(n > 0 for n in counts[3:])


def test_toxicity_finds_held_out_insults(spark):
    # The insults are made-up words.
    insults = ["grubnak", "grubnaks", "zwolter"]
    rows = [(i, sentence(i) + (f" {insults[i % 3]} you {insults[i % 2]}" if i % 4 == 0 else "")) for i in range(400)]
    docs = documents(spark, [*rows, (900, None), (901, ""), (None, "grubnak")], ", toxic string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(900, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r.chance for r in docs.select("doc_id", toxicity.toxicity(model).alias("chance")).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert found[900] == found[901] < 0.3
    untaught = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity(untaught) >= 0.3).count() == 0


def test_strongest_words_are_set_against_the_length_of_the_text(spark):
    random = np.random.default_rng(5)
    vocabulary = ["".join(random.choice(list("abcdefghijkl"), 6)) for _ in range(20_000)]
    ratios = toxicity.SequenceRatios([word[:5] for word in vocabulary], random.normal(0, 3, len(vocabulary)))
    words = spark.createDataFrame([(word, 0, 1) for word in vocabulary], "word string, toxic long, ordinary long")
    chance = toxicity.strongest_by_chance(words, ratios)
    strongest = []
    for length in (64, 8192):
        texts = [" ".join(random.choice(vocabulary, length)) for _ in range(40)]
        evidence = toxicity.document_evidence(texts, WordCache(None), ratios)
        strongest.append((evidence[:, 1].mean(), toxicity.allowed_for(evidence, chance)[:, 1].mean()))
    (short, short_allowed), (long, long_allowed) = strongest
    assert long - short > 3 and abs(long_allowed - short_allowed) < 1


def test_every_letter_sequence_keeps_its_own_ratio(spark):
    random = np.random.default_rng(3)
    letters = [chr(0x4e00 + i) for i in range(3000)]
    texts = ["".join(random.choice(letters, 400)) for _ in range(1500)]
    docs = documents(spark, list(enumerate(texts))).repartition(8)
    model = toxicity.fit_toxicity(docs, spark.range(1500).selectExpr("id AS doc_id", "int(id % 2) AS toxic"), sample_rows=20)
    sequences = {text[i:i + 5] for text in texts for i in range(396)}
    assert len(model.ratios.hashes) > len(sequences) > 500_000
    hashes = [toxicity.sequence_hashes(toxicity.letter_numbers(text), 5) for text in texts]
    signs = [np.sign(model.ratios.of(own)) for own in hashes[:40]]
    assert all((sign == (1 if i % 2 else -1)).mean() > 0.99 for i, sign in enumerate(signs))
    new = toxicity.letter_numbers("".join(random.choice(letters, 1000)))
    assert np.isnan(model.ratios.of(toxicity.sequence_hashes(new, 5))).all()


def brute_word_evidence(word, texts, order=5, discount=0.75):
    """Interpolated Kneser-Ney by its definition: the shorter contexts are shared, the longest belongs to a class."""
    grams = {label: Counter() for label in (0, 1)}
    for text, label in texts:
        for own in text.split():
            padded = "<" * (order - 1) + own + ">"
            grams[label].update(padded[i:i + order] for i in range(len(own) + 1))
    kinds = {order: Counter(set(grams[0]) | set(grams[1]))}
    for length in range(order - 1, 0, -1):
        kinds[length] = Counter(gram[1:] for gram in kinds[length + 1])

    def chance(gram, counts):
        if len(gram) == 1:
            return counts[gram] / sum(counts.values())
        lower = chance(gram[1:], kinds[len(gram) - 1])
        after = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not after:
            return lower
        return (max(counts[gram] - discount, 0) + discount * len(after) * lower) / sum(after)

    padded = "<" * (order - 1) + word + ">"
    return sum(math.log(chance(padded[i:i + order], grams[1]) / chance(padded[i:i + order], grams[0])) for i in range(len(word) + 1))


def test_word_evidence_equals_kneser_ney_by_definition(spark):
    random = np.random.default_rng(2)
    texts = [(" ".join("".join(random.choice(list("abcd"), random.integers(1, 8))) for _ in range(30)), i % 3 == 0) for i in range(12)]
    words = toxicity.word_counts(spark.createDataFrame([(text, int(label)) for text, label in texts], "text string, toxic int"))
    table = toxicity.log_ratios(words).toPandas()
    ratios = toxicity.SequenceRatios(table["sequence"], table["ratio"])
    asked = ["a", "abcd", "dddddddd", *texts[0][0].split()[:5], *texts[1][0].split()[:5], "bacbacbacbd"]
    expected = [brute_word_evidence(word, texts) for word in asked]
    assert toxicity.word_evidence(asked, ratios) == pytest.approx(expected, abs=1e-4)


def test_unlabelled_texts_stay_out_of_the_shuffle(spark):
    docs = spark.range(20_000).selectExpr("if(id = 7, 5, id) AS doc_id", "'a text' AS text").union(spark.sql("SELECT NULL, 'a text'"))
    marked = spark.range(0, 20_000, 5).selectExpr("int(id) AS doc_id", "1 AS toxic")
    kept = toxicity.leave_out_unlabelled(docs, marked)
    assert kept.where("doc_id % 5 = 0").count() == 4001  # id 5 is there twice
    assert kept.count() < 4001 + 0.1 * 16_000
    assert toxicity.leave_out_unlabelled(docs, marked.limit(0)).count() == 0


def test_texts_are_shuffled_once_to_learn_toxicity(spark, monkeypatch):
    plans, store = [], toxicity.cut_lineage
    monkeypatch.setattr(toxicity, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    docs = spark.range(40).selectExpr("id AS doc_id", "if(id % 2 = 1, 'grubnak you', 'a fine day') AS text")
    toxicity.fit_toxicity(docs, spark.range(30).selectExpr("id AS doc_id", "int(id % 2) AS toxic"))
    measured = plans[-1]
    # Evidence is worked out below the join with the labels, so only numbers are shuffled.
    assert measured.index("SortMergeJoin") < measured.index("ArrowEvalPython")


def test_every_labelled_document_teaches_toxicity(spark):
    # Only the last documents by the hash of their ids hold the insult, a made-up word.
    last = [row.id for row in spark.range(10_150).orderBy(F.xxhash64("id").desc()).limit(150).collect()]
    docs = spark.range(10_150).select(F.col("id").alias("doc_id"), F.col("id").isin(last).cast("int").alias("label"))
    docs = docs.withColumn("text", F.when(F.col("label") == 1, "you grubnak there").otherwise("a fine day there")).cache()
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", F.col("label").alias("toxic")))
    assert docs.where((toxicity.toxicity(model) >= 0.3) != (F.col("label") == 1)).count() == 0


def test_labelled_documents_are_limited(spark):
    docs = documents(spark, [(i, "".join(chr(0x4e00 + 20 * i + j) for j in range(20))) for i in range(60)])
    labels = spark.range(60).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    few, all_of_them = (toxicity.fit_toxicity(docs, labels, labelled_documents=n).ratios.hashes for n in (4, 60))
    assert 0 < 14 * len(few) < len(all_of_them)


LANGUAGES = {"en": "the and with this from they would there about which",
             "de": "der und nicht auch werden eine über wird sich noch",
             "fr": "les dans une pour avec cette être mais tout où"}


def test_language_of_whole_and_switching_texts(spark):
    random = np.random.default_rng(6)
    text = lambda lang, n: " ".join(random.choice(LANGUAGES[lang].split(), n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(LANGUAGES) * 30)]
    model = language.fit_language(documents(spark, [*rows, (500, None, "en"), (501, "x", None)]))
    asked = {0: (text("de", 200), "de"), 1: (text("fr", 5), "fr"), 2: (text("en", 30) + " " + text("fr", 90), "fr"),
             3: (None, "und"), 4: ("", "und"), 5: ("12 ½ !?", "und"), 6: (text("en", 50_000), "en")}
    docs = documents(spark, [(i, t) for i, (t, _) in asked.items()], ", lang_pred string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.language(model).alias("found")).collect()}
    assert {i: r.lang for i, r in found.items()} == {i: lang for i, (_, lang) in asked.items()}
    assert 0.6 < found[2].score < 0.9 and found[3].score == 0
    untaught = language.fit_language(docs.limit(0))
    assert {r[0].lang for r in docs.select(language.language(untaught)).collect()} == {"und"}


def test_chain_marginals_equal_enumeration():
    from itertools import product

    random = np.random.default_rng(7)
    texts, transitions = [random.normal(size=(n, 2)) for n in (1, 4, 3)], random.normal(size=(2, 2))
    shares = language.label_shares(texts, transitions)
    for text, share in zip(texts, shares):
        paths = list(product(range(2), repeat=len(text)))
        weight = np.array([np.exp(sum(text[i, k] for i, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
                           for path in paths])
        assert np.allclose(share, [(weight * [path.count(k) / len(text) for path in paths]).sum() / weight.sum() for k in range(2)])


RULES = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"), url_filter.Rule("block", "com/de/")]


def test_url_rules_and_parts(spark):
    urls = {"http://a.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://notexample.org/es/?q=1": ("notexample.org", "/es/", "org/", "allow"),
            "http://x.com/de/5#top": ("x.com", "/de/5", "com/de/", "block"),
            "http://x.org": ("x.org", "", None, None), "x.org/es/": ("", "", None, None), None: ("", "", None, None),
            "http://h.org/a://b.com/de/": ("h.org", "/a://b.com/de/", "org/", "allow"), "": ("", "", None, None)}
    rows = [(i, url, "x") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows * 2, "page_id long, url string, verdict string")
    found = url_filter.judge(pages, RULES).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        host, path, rule, verdict = list(urls.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ([verdict] if verdict else ["allow", "block"])
    assert {r.verdict for r in url_filter.judge(pages, []).collect()} == {"allow"}


def test_audit_finds_each_damaged_record(spark):
    # The damage is made up for the test.
    body = lambda i: f"record {i} " + "x" * (i * 37 % 900)
    rows = [(f"a{i % 3}", i, body(i)) for i in range(3000)] + [(None, 1, "x"), ("a0", None, "x")]
    changed = {30: "record thirty", 1500: body(1500).replace("record", "rekord"), 2999: None}
    other = [(a, i, changed.get(i, r)) for a, i, r in rows if i != 700] + [("a1", 9001, "new"), ("b", 1, "new")]
    schema = "archive string, position long, record string"
    original, replica = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    found = {(r.archive, r.position, r.damage) for r in warc_audit.audit(original, replica).collect()}
    assert found == {("a0", 30, "altered"), ("a0", 1500, "altered"), ("a2", 2999, "altered"), ("a1", 700, "missing"),
                     ("a1", 9001, "added"), ("b", 1, "added")}
    assert warc_audit.audit(original, original).count() == 0

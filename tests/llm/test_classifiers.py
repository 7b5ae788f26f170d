"""Learned operators against held-out labels and odd rows, on small tables."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.language_id import ByteTagger, cut_windows, identify_languages
from starwright.llm import language_model
from starwright.llm.language_model import CLASSES, WINDOW, AttentionModel, KeyTable, score_documents
from starwright.llm.byte_pairs import read_rank_file
from starwright.llm.mixing import mix_documents
from starwright.llm.quality_rules import fit_forest, judge_documents, rule_counts
from starwright.llm.words import WordHashes


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up rows with nulls, repeats and a clashing column."""
    rows = [(1, None, "en", "x"), (2, "", None, "x"), (3, "12 34 !!", "de", None), (3, "12 34 !!", "de", None), (4, "word " * 5000, "en", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_of_held_out_documents(spark, small_tables):
    docs = table(spark, small_tables, "documents")
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert held_out[0] >= 0.9 and held_out[1] > 40
    assert found.where("score < 0 or score > 1").count() == 0


def test_languages_of_odd_rows(odd_rows):
    found = identify_languages(odd_rows).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:4]] == ["und"] * 4 and len(found) == 5
    assert identify_languages(odd_rows.limit(0)).count() == 0


def test_gradients_of_the_recurrent_network_match_differences():
    tagger = ByteTagger(["a", "b"])
    codes, step = cut_windows(bytes(range(60, 100)))[:, :12].T, 1e-2
    kept = []
    states = tagger.ahead.run(codes, kept)
    wanted = np.random.default_rng(1).normal(size=states[1:].shape).astype(np.float32)
    gradient = tagger.ahead.gradients(codes, states, kept, wanted)[1]
    for place in [(0, 0), (7, 2), (13, 4)]:
        tagger.ahead.state[place] += step
        more = (tagger.ahead.run(codes)[1:] * wanted).sum()
        tagger.ahead.state[place] -= 2 * step
        less = (tagger.ahead.run(codes)[1:] * wanted).sum()
        tagger.ahead.state[place] += step
        assert gradient[place] == pytest.approx((more - less) / (2 * step), rel=0.05, abs=2e-3)


def test_rule_counts_of_known_text():
    text = "a b c d e\n\nx # y|z\na b c d e\n \n"
    assert rule_counts(text, WordHashes())[0] == [13, 15, 2, 1, 10]
    assert rule_counts(None, WordHashes())[0] == [0] * 5


def test_quality_verdicts_agree_with_labels(spark, small_tables):
    docs, labels = table(spark, small_tables, "documents"), table(spark, small_tables, "labels")
    judged = judge_documents(docs, labels).join(labels, "doc_id")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.9 and shares[0] < 0.4
    assert judge_documents(docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_quality_of_odd_rows(spark, odd_rows):
    labels = spark.createDataFrame([(4, 1), (9, None)], "doc_id long, quality int")
    assert [r.kept for r in judge_documents(odd_rows, labels).orderBy("doc_id").collect()] == [False] * 5


def test_every_labelled_document_shapes_the_quality_threshold(spark):
    # Made-up statistics: 12,000 good rows close together, and a few bad ones that lie apart.
    rows = spark.range(12_000).selectExpr("1 as quality", "array(0.5 + id % 100 / 2000, 0.5) as ratios")
    far = spark.range(12).selectExpr("0 as quality", "array(0.05D, 0.9D) as ratios")
    forest, threshold = fit_forest(rows.union(far))
    held = forest.path_lengths(np.array([[0.52, 0.5], [0.05, 0.9]]))
    assert held[1] < threshold < held[0]
    more = spark.range(3_000).selectExpr("1 as quality", "array(0.05D, 0.9D) as ratios")
    forest, threshold = fit_forest(rows.union(far).union(more))
    assert forest.path_lengths(np.array([[0.05, 0.9]]))[0] > held[1] + 1 and threshold < held[0]


def test_mixture_meets_its_targets(spark):
    # Made-up documents of two plain domains, three to one.
    rows = [(i, ("red green blue " if i % 4 else "one two three ") * 20) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 > 0, "colour").otherwise("number").alias("domain"))
    mixed = mix_documents(docs, labels, {"colour": 0.5, "number": 0.5})
    total = mixed.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("posteriors")[k]) for k in (0, 1)]).first()
    assert total[0] / sum(total) == pytest.approx(0.5, abs=0.02)
    assert mixed.where("rate < 0 or copies < 0").count() == 0
    assert mix_documents(docs.limit(0), labels, {"colour": 1.0}).count() == 0


def test_model_scores_and_word_scores(spark, small_tables):
    docs = table(spark, small_tables, "documents").union(spark.createDataFrame(
        [(10**6, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long"))
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [b" "]) for r in docs.collect()]
    from collections import Counter
    from math import log10
    from zlib import crc32

    held = {i: crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(word for i, words in rows if not held[i] for word in words)
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_documents(docs, read_rank_file()).collect()}
    assert len(found) == len(rows)
    for i, words in rows:
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert row.score < 0


def test_scores_learn_context_from_every_document(spark, monkeypatch):
    # Made-up texts: one order of words is common in training, the other one only stands in a held-out text.
    held_out = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts = {i: "green river stone" if i % 2 else "stone lamp green" for i in range(200)}
    texts |= {held_out[0]: "green river stone lamp", held_out[1]: "river green lamp stone"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(language_model, "ROUNDS", ())
    scores = {r.doc_id: r.score for r in score_documents(docs, read_rank_file()).collect()}
    assert scores[held_out[0]] > scores[held_out[1]] + 2
    monkeypatch.setattr(language_model, "SHARED_PAIRS", 0)
    joined = {r.doc_id: r.score for r in score_documents(docs, read_rank_file()).collect()}
    assert joined == pytest.approx(scores, abs=1e-4)


def test_network_learns_from_every_window(spark):
    # Made-up texts of numbers, each far longer than a few windows.
    texts = [" ".join(str(n) for n in range(k, 900, 3)) for k in range(3)]
    docs, ranks = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), read_rank_file()
    counts = language_model._count_corpus(docs, ranks).cache()
    ids = counts.where("kind = 1").toPandas()
    model = language_model.train_model(docs, ranks, ids, counts.where("kind = 2"))
    moved = (model.weights["embed"] != AttentionModel(len(model.classes), model.classes).weights["embed"]).any(axis=1)
    assert len(ids) > 200 and moved[ids["key"]].all()


def test_probabilities_of_next_subwords_sum_to_one():
    random, ids = np.random.default_rng(1), 40
    model = AttentionModel(ids, np.arange(ids) % CLASSES)
    pairs = random.integers(4, size=(ids, ids)) * random.integers(3, size=(ids, ids))
    model.count(pairs.sum(axis=0))
    model.follow(np.stack([pairs[:, model.classes == k].sum(axis=1) for k in range(CLASSES)], axis=1))
    given = np.tile(random.integers(ids, size=WINDOW), (ids, 1))
    following = np.tile(np.arange(ids)[:, None], WINDOW)
    found = model.log10(given, following, model.tables()) + model.gains(given * ids + following, pairs[given, following])
    assert (10.0**found).sum(axis=0) == pytest.approx(np.ones(WINDOW), abs=1e-4)


def test_key_table_finds_what_a_search_finds(monkeypatch):
    monkeypatch.setattr(KeyTable, "SLOT_BITS", 6)  # most keys are crowded out
    keys, asked = np.unique(np.random.default_rng(1).integers(-300, 300, 150)), np.arange(-300, 300)
    places, others = KeyTable(keys).find(asked)
    assert (keys[places] == asked[np.isin(asked, keys)]).all() and set(others) == set(asked) - set(keys)
    assert len(KeyTable(keys[:0]).find(asked)[1]) == len(asked)

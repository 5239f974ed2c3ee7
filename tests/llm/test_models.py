"""Language, toxicity, language-model and nearest-vector operators on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.llm.language import identify_languages
from helioframe.llm.language_model import GatedNetwork, score_texts
from helioframe.llm.nearest_vectors import nearest_vectors
from helioframe.llm.toxicity import drop_toxic, score_toxicity, toxic_marks

SYLLABLES = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["schl", "ung", "eit", "ver"], "cc": ["ção", "lh", "eux", "ê"]}


def made_up_text(draw: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.choice([1, 2, 3]))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    return [(k, made_up_text(draw, lang, draw.choice([20, 60, 200])), lang) for k in range(240) for lang in [draw.choice(list(SYLLABLES))]]


def test_languages_of_held_out_texts(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1000, None, None), (1001, "", "aa"), (1002, "12 !? 3", "aa")], rows.schema)
    found = {r["doc_id"]: r for r in identify_languages(rows.where("doc_id >= 120").unionByName(odd), rows.where("doc_id < 120")).collect()}
    assert all(found[k]["lang_pred"] == lang and 0.9 < found[k]["score"] <= 1 for k, _, lang in texts if k >= 120)
    assert all(found[k]["lang_pred"] == "und" and found[k]["score"] == 0 for k in (1000, 1001, 1002))


def test_a_text_in_two_languages_is_a_mixture(spark, texts):
    draw = random.Random(2)
    both = made_up_text(draw, "aa", 150) + " " + made_up_text(draw, "bb", 50)
    training = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = identify_languages(spark.createDataFrame([(1, both)], "doc_id long, text string"), training).first()
    assert found["lang_pred"] == "aa"
    assert {x["lang"] for x in found["mixture"]} == {"aa", "bb"}


def test_languages_without_training_are_unknown(spark, texts):
    rows = spark.createDataFrame(texts[:3], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in identify_languages(rows, rows.limit(0)).collect()} == {"und"}


def test_toxic_texts_are_told_apart(spark, texts):
    draw = random.Random(3)
    insults = ["grumblehead", "nastyfoot", "vilebrain"]  # made-up insults
    rows = []
    for k, text, _ in texts:
        words = text.split()
        toxic = k % 4 == 0
        if toxic:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(insults))
        rows.append((k, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(labelled.where("doc_id >= 160"), labelled.where("doc_id < 160")).collect()}
    right = [found[k]["predicted"] == toxic for k, _, toxic in rows if k >= 160]
    assert np.mean(right) > 0.9
    assert all(0 <= r["score"] <= 1 for r in found.values())
    ordinary = labelled.where("toxic = 0")  # the share of toxic labels is 0, and that is every score
    assert {round(r["score"], 4) for r in score_toxicity(labelled, ordinary).collect()} == {0.0}
    documents = labelled.select("doc_id", "text", F.lit(1).alias("marked"))
    kept = drop_toxic(documents, labelled.select("doc_id", "toxic"))
    assert kept.columns == documents.columns
    toxic_left = [r["doc_id"] for r in kept.collect() if r["doc_id"] % 4 == 0]
    assert len(toxic_left) < 12


def test_marks_of_a_small_group_of_toxic_texts():
    draw = random.Random(8)
    ordinary = [made_up_text(draw, "aa", 20).encode() for _ in range(2000)]
    toxic = [x + b" grumblehead" for x in ordinary[:980]] + [x + b" vilebrain zok" for x in ordinary[:20]]  # made-up insults
    marks = toxic_marks(toxic, ordinary)
    assert {b"grumblehead", b"vilebrain", b"zok"} <= set(marks)
    assert len(marks) < 10


def test_network_gradients_match_differences():
    network = GatedNetwork(np.array([0, 2, 5]), np.ones(7), hidden=4)
    draw = np.random.default_rng(0)
    network.weights = {k: draw.normal(size=v.shape) for k, v in network.weights.items()}
    given, wanted = draw.integers(0, 8, (6, 3)), draw.integers(0, 7, (6, 3))
    given[2, 1], wanted[3, 1] = 0, 0
    state = draw.normal(size=(3, 4))
    grad, _, _ = network.slopes(state, given, wanted)
    for name, weights in network.weights.items():
        place = tuple(0 for _ in weights.shape)
        kept, near = weights[place], []
        for step in (1e-5, -1e-5):
            weights[place] = kept + step
            near.append(network.slopes(state, given, wanted)[2])
        weights[place] = kept
        assert np.isclose(grad[name][place], (near[0] - near[1]) / 2e-5, atol=1e-6)


def test_scores_of_texts(spark, texts, monkeypatch):
    monkeypatch.setattr("helioframe.llm.language_model.HEAD", 70)
    rows = [(k, text) for k, text, _ in texts] + [(500, None), (501, ""), (502, "neverseen KA ka"), (3, texts[3][1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    training = documents.where("doc_id < 150")
    counts: dict[str, int] = {}
    taught = [text for k, text in rows if k < 150]
    for text in taught:
        for word in [*text.split(), "<end>"]:
            counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    found = score_texts(documents, training).collect()
    assert len(found) == len(rows)
    wanted = dict(rows)
    for row in found:
        words = [*(w.lower() if w.isascii() else w for w in (wanted[row["doc_id"]] or "").split()), "<end>"]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert np.isclose(row["base_score"], base)
    held_out = [r for r in found if 150 <= r["doc_id"] < 240]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_the_order_of_words_counts(spark):
    draw = random.Random(6)
    letters = "bcdfghjklmnpqrstvwxyz"
    # Made-up words; both halves of the pair are spelled with the same pairs of letters, and their halves take turns.
    pairs = [(f"a{p}a{q}a", f"a{q}a{p}a") for p in letters for q in letters if p < q]
    rows, moved = [], []
    for k in range(600):
        first, second = ([draw.choice(pairs)[half] for _ in range(40)] for half in (0, 1))
        rows.append((k, " ".join(x for both in zip(first, second, strict=True) for x in both)))
        moved.append((1000 + k, " ".join(first + second)))
    documents = spark.createDataFrame(rows + moved[:20], "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(documents, documents.where("doc_id < 600")).collect()}
    assert all(np.isclose(found[k]["base_score"], found[1000 + k]["base_score"]) for k in range(20))
    assert min(found[k]["score"] - found[1000 + k]["score"] for k in range(20)) > 20


def test_every_training_text_teaches_the_network(spark):
    draw = random.Random(7)
    ids = spark.range(4000).orderBy(F.xxhash64("id"), "id").collect()
    rare = {r["id"] for r in ids[2000:] if r["id"] % 10 == 0}  # a kind of text that no small sample by hash holds
    common, other = [[f"{start}{k}" for k in range(30)] for start in ("mo", "zy")]  # made-up words
    rows = [(k, " ".join(draw.choices(other if k in rare else common, k=20))) for k in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(documents.where("doc_id % 10 = 0"), documents).collect()
    gains = [r["score"] - r["base_score"] for r in found if r["doc_id"] in rare]
    assert np.mean(gains) > 10


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16)) * 3
    vectors = centres[draw.integers(0, 12, 2500)] + draw.normal(size=(2500, 16))
    vectors[7:40] = vectors[6]  # ties
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0, None] * 8), (9400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 2500, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(2500), distance))[:10]
        hits += len(set(best.tolist()) & {k for k, _ in near})
        assert near == sorted(near, key=lambda x: (x[1], x[0]))
        assert all(np.isclose(distance[k], score, rtol=1e-12) for k, score in near)
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_scores_without_training_texts(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(documents, documents.limit(0)).collect()}
    assert {k: tuple(r)[1:5] for k, r in found.items()} == {1: (4, 0, 0, 0.0), 2: (1, 0, 0, 0.0)}
    assert found[1]["score"] < found[2]["score"] < 0
    assert score_texts(documents.limit(0), documents.limit(0)).count() == 0

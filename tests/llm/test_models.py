"""Language-model scores, toxicity and nearest neighbours: exact laws and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import katz, neighbours, toxicity
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_back_off_probabilities_add_up_to_one():
    alone = np.array([0.5, 0.3, 0.15, 0.05])
    discounts = katz.good_turing({1: 10, 2: 4, 3: 2, 4: 1, 5: 1, 6: 1})
    for counts in ([0, 0, 0, 0], [1, 0, 2, 0], [100, 0, 0, 0], [3, 1, 1, 1], [0, 0, 0, 7]):
        p = katz.back_off(np.array(counts), alone, discounts)
        assert math.isclose(p.sum(), 1) and (p > 0).all()


def test_scores_against_plain_counts(spark):
    texts = [" ".join(f"{w} x{w}" for w in prose(i, 60, 100).split()) for i in range(60)] + ODD_TEXTS  # order matters
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in katz.score_texts(docs, docs.where("doc_id % 5 <> 0"), frequent=50).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in katz.words_of(t or ""))
    total, kinds = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        words = katz.words_of(t or "")
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert rows[i]["train_tokens"] == total and math.isfinite(rows[i]["score"])
    held_out = [r for i, r in rows.items() if i % 5 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def _katz_by_hand(texts, scored):
    """Trigram scores from plain dictionaries, with the sums over the whole vocabulary written out."""
    grams = [Counter(), Counter(), Counter()]
    for t in texts:
        words = [katz.END, katz.END, *katz.words_of(t or "")]
        for i in range(2, len(words)):
            for n in range(3):
                grams[n][tuple(words[i - n : i + 1])] += 1
    discounts = [[1, *katz.good_turing(Counter(g.values()))] for g in grams]
    kept = [{g: c * (discounts[n][c] if c <= katz.DISCOUNTED else 1) for g, c in grams[n].items()} for n in range(3)]
    tokens, after = sum(grams[0].values()), [{}, {}, {}]
    for n in (1, 2):
        for g in grams[n]:
            after[n].setdefault(g[:-1], []).append(g[-1])
    unseen = (1 + tokens - sum(kept[0].values())) / (tokens + 1)
    found = {}

    def p(gram):
        if gram not in found:
            n, context = len(gram) - 1, gram[:-1]
            if n == 0:
                found[gram] = kept[0][gram] / (tokens + 1) if gram in kept[0] else unseen
            elif context not in after[n]:
                found[gram] = p(gram[1:])
            else:
                follow = after[n][context]
                total = sum(grams[n][*context, w] for w in follow)
                mass = sum(kept[n][*context, w] for w in follow) / total
                freed = max(1 - mass, 1 / (total + 1))
                if gram in kept[n]:
                    found[gram] = kept[n][gram] / total * (1 - freed) / mass
                else:
                    found[gram] = freed * p(gram[1:]) / (1 - sum(p((*context[1:], w)) for w in follow))
        return found[gram]

    scores = []
    for t in scored:
        words = [katz.END, katz.END, *katz.words_of(t or "")]
        scores.append(sum(math.log10(p(tuple(words[i - 2 : i + 1]))) for i in range(2, len(words))))
    kinds = [g[0] for g in grams[0]]
    for context in [*list(after[2])[:20], (b"never", b"seen")]:
        assert math.isclose(sum(p((*context, w)) for w in [*kinds, b"not a word"]), 1)
    return scores


@pytest.mark.parametrize(("frequent", "partition_tokens"), [(1 << 20, 1 << 20), (20, 300)])
def test_scores_are_those_of_word_trigrams(spark, frequent, partition_tokens):
    texts = [prose(i, 80, 300) for i in range(60)] + [prose(i, 40, 300) + " new words" for i in range(12)] + ODD_TEXTS
    docs = documents(spark, texts)
    want = _katz_by_hand([t for i, t in enumerate(texts) if i % 5], texts)
    for training in (F.col("doc_id") % 5 != 0, docs.where("doc_id % 5 <> 0")):
        rows = katz.score_texts(docs, training, frequent=frequent, partition_tokens=partition_tokens).collect()
        assert len(rows) == len(texts)
        assert all(math.isclose(r["score"], want[r["doc_id"]], rel_tol=1e-9) for r in rows)


def test_an_empty_training_table_gives_finite_scores(spark):
    docs = documents(spark, ["a b", None])
    rows = katz.score_texts(docs, docs.where("false")).collect()
    assert len(rows) == 2 and all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in rows)


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(5)
    insults = ["zuk", "vorp", "grimble", "snarf"]  # stand-ins for insults
    texts, toxic = [], []
    for i in range(500):
        words = prose(i, r.randint(40, 200), 500).split()
        toxic.append(int(i % 3 == 0))
        if toxic[-1]:
            for _ in range(len(words) // 20):
                words.insert(r.randrange(len(words)), r.choice(insults))
        texts.append(" ".join(words))
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, t, 1) for i, t in enumerate(toxic) if i < 400] + [(7, None, 0), (None, 1, 1)], "doc_id long, toxic int, text int")
    model = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(400, 500)]) > 0.97
    assert all(scores[i] < 0.5 for i in range(500, docs.count()))
    untaught = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, untaught).where("score >= 0.5").count() == 0


@pytest.mark.parametrize("shard_size", [100, 100_000])
def test_neighbours_against_brute_force(spark, monkeypatch, shard_size):
    monkeypatch.setattr(neighbours, "SHARD_SIZE", shard_size)
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(20, 24))[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 24))).astype(np.float32)
    points[100:160] = points[100]  # equal vectors: ties go to smaller ids
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] * 24, [1.0]]
    rows += [(1500 + 50 * i, v, 0) for i, v in enumerate(odd)] + [(3, points[3].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got: dict[int, list] = {}
    for r in neighbours.nearest(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(got) == set(range(0, 1500, 50))
    found = 0
    for q, hits in got.items():
        distances = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(1500), distances)) if i != q][:10]
        assert hits == sorted(hits) and np.allclose([s for s, _ in hits], distances[[i for _, i in hits]])
        found += len({i for _, i in hits} & set(want))
    assert found >= 0.9 * 10 * len(got)
    assert [i for _, i in got[100]] == list(range(101, 111))
    assert neighbours.nearest(table.where("false"), "true").count() == 0

"""Models (stage network, trained classifier, clustering) and whole-job properties."""

import math
import os
import tempfile
import time
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.operators import classify
from dealerlens.plans import classifier, inputs, streams
from dealerlens.plans.preprocess import write_processed_reviews
from dealerlens.sources.tables import read_table

from .conftest import data_dir


def _small_weights(vocab, embed=3, hidden=2, seed=3):
    rng = np.random.default_rng(seed)

    def m(*shape):
        return rng.standard_normal(shape)

    return classify.BiLstmWeights(
        embedding=m(vocab, embed), w_ih_f=m(4 * hidden, embed), w_hh_f=m(4 * hidden, hidden),
        b_ih_f=m(4 * hidden), b_hh_f=m(4 * hidden), w_ih_b=m(4 * hidden, embed),
        w_hh_b=m(4 * hidden, hidden), b_ih_b=m(4 * hidden), b_hh_b=m(4 * hidden),
        out_w=m(4, 2 * hidden), out_b=m(4))


def _scalar_lstm(xs, w_ih, w_hh, b_ih, b_hh):
    """One direction, one sequence, written out gate by gate."""
    hidden = w_hh.shape[1]
    h, c, out = [0.0] * hidden, [0.0] * hidden, []

    def sig(v):
        return 1 / (1 + math.exp(-v))

    for x in xs:
        gates = [sum(w_ih[k][j] * x[j] for j in range(len(x))) + sum(w_hh[k][j] * h[j] for j in range(hidden))
                 + b_ih[k] + b_hh[k] for k in range(4 * hidden)]
        i = [sig(g) for g in gates[:hidden]]
        f = [sig(g) for g in gates[hidden:2 * hidden]]
        g_ = [math.tanh(g) for g in gates[2 * hidden:3 * hidden]]
        o = [sig(g) for g in gates[3 * hidden:]]
        c = [f[k] * c[k] + i[k] * g_[k] for k in range(hidden)]
        h = [o[k] * math.tanh(c[k]) for k in range(hidden)]
        out.append(h)
    return out


# Without padding, all padding, and padding between tokens; the last row repeats the first.
SEQUENCES = [[2, 5, 1, 0], [3, 0, 0, 0], [0, 0, 0, 0], [4, 0, 2, 0], [5, 4, 3, 2], [2, 5, 1, 0]]


@pytest.mark.parametrize("row", range(len(SEQUENCES)))
def test_bilstm_matches_scalar_reference(row):
    w = _small_weights(6)
    ids = SEQUENCES[row]
    xs = [list(w.embedding[i]) for i in ids]
    fwd = _scalar_lstm(xs, w.w_ih_f, w.w_hh_f, w.b_ih_f, w.b_hh_f)
    bwd = _scalar_lstm(xs[::-1], w.w_ih_b, w.w_hh_b, w.b_ih_b, w.b_hh_b)[::-1]
    pooled = [max(fwd[t][k] for t in range(len(ids))) for k in range(2)] + \
             [max(bwd[t][k] for t in range(len(ids))) for k in range(2)]
    expected = [1 / (1 + math.exp(-(sum(w.out_w[s][k] * pooled[k] for k in range(4)) + w.out_b[s]))) for s in range(4)]
    for pad_id in (0, 5):
        got = classify.bilstm_forward(w, np.array(SEQUENCES), pad_id, batch=4)[row]
        assert np.allclose(got, expected, atol=1e-12)


def test_scores_do_not_depend_on_batching(spark):
    vocab = spark.createDataFrame([("<PAD>", 0), ("<UNK>", 1), ("good", 2), ("bad", 3), ("service", 4), ("wait", 5)],
                                  "token string, token_id int")
    reviews = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["good service", "bad wait", "", "zzz good bad", "service"] * 4)],
        "review_id long, review string")
    w = _small_weights(6)
    a = classify.BiLstmScorer(w, vocab, max_len=6, batch_size=1).score(reviews).orderBy("review_id").collect()
    b = classify.BiLstmScorer(w, vocab, max_len=6, batch_size=64).score(reviews.repartition(3)).orderBy("review_id").collect()
    for x, y in zip(a, b):
        assert all(abs(x[c] - y[c]) < 1e-12 for c in ("pre_visit_prob", "after_sales_prob"))


def test_encoding_pads_and_marks_unknown(spark):
    vocab = spark.createDataFrame([("<PAD>", 0), ("<UNK>", 1), ("good", 2)], "token string, token_id int")
    tokens = spark.createDataFrame([(1, ["good", "zzz"]), (2, []), (3, ["good"] * 6)],
                                   "review_id long, tokens array<string>")
    got = {r[0]: r[1] for r in classify.encode_reviews(tokens, vocab, max_len=4).collect()}
    assert got == {1: [2, 1, 0, 0], 2: [0, 0, 0, 0], 3: [2, 2, 2, 2]}


def test_tokens_delete_punctuation(spark):
    df = spark.createDataFrame([(1, "No-pressure, don't WAIT!"), (2, "...")], "review_id long, review string")
    got = {r[0]: r[1] for r in classify.tokenize_reviews(df).collect()}
    assert got == {1: ["nopressure", "dont", "wait"], 2: []}


def test_trained_classifier_reaches_quality_on_held_out_labels(spark):
    report = {r["stage"]: r for r in classifier.evaluate_journey_classifier(spark, data_dir("sf0.01")).collect()}
    assert report["micro"]["f1"] >= 0.70


def test_stream_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = data_dir("sf0.001")
    first = streams.stream_preprocess_reviews(spark, base, root)
    again = streams.stream_preprocess_reviews(spark, base, root)
    expected = inputs.processed_reviews(spark, base)
    assert first.count() == again.count() == expected.count() == first.select("review_id").distinct().count()
    assert again.exceptAll(expected).count() == 0
    heat = {(r[0], r[1]): r[2] for r in streams.stream_journey_heatmap(spark, base, root + "/hm").collect()}
    heat2 = {(r[0], r[1]): r[2] for r in streams.stream_journey_heatmap(spark, base, root + "/hm").collect()}
    from dealerlens.plans import dashboard
    batch = {(r["journey"], r["satisfaction"]): r["count"] for r in dashboard.journey_heatmap(spark, base).collect()}
    assert heat == heat2 == batch


def test_stage_scores_come_from_the_given_network(spark):
    base = data_dir("sf0.001")
    vectors = {r.token_id: np.array(r.weights) for r in read_table(spark, base, "token_vectors").collect()}
    units = {(r.layer, r.gate if r.layer != "stage" else None, r.unit): np.array(r.weights)
             for r in read_table(spark, base, "stage_network").collect()}

    def sig(v):
        return 1 / (1 + np.exp(-v))

    def largest(layer, ids):
        gate = {g: np.array([units[layer, g, u] for u in range(128)]) for g in ("input", "forget", "cell", "output")}
        h = c = np.zeros(128)
        most = np.full(128, -np.inf)
        for i in ids:
            z = np.concatenate([vectors[i], h, [1.0]])
            c = sig(gate["forget"] @ z) * c + sig(gate["input"] @ z) * np.tanh(gate["cell"] @ z)
            h = sig(gate["output"] @ z) * np.tanh(c)
            most = np.maximum(most, h)
        return most

    scores = {r.review_id: r for r in classifier.score_journeys(spark, base).collect()}
    encoded = classifier.encode_reviews(spark, base).collect()
    assert len(scores) == len(encoded)
    for row in encoded[:20]:
        m = np.concatenate([largest("forward", row.token_ids), largest("backward", row.token_ids[::-1]), [1.0]])
        for k, s in enumerate(config.STAGES):
            p = sig(units["stage", None, k] @ m)
            assert abs(scores[row.review_id][config.prob_col(s)] - p) < 1e-9
            assert scores[row.review_id][config.pred_col(s)] == int(p > 0.5)
    alike = {}
    for row in encoded:
        alike.setdefault(tuple(row.token_ids), set()).add(tuple(scores[row.review_id])[1:])
    assert all(len(found) == 1 for found in alike.values())


def test_reviews_that_break_a_rule_are_set_aside_before_the_write(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/processed"
    spark.range(3).write.parquet(target)
    table = write_processed_reviews(spark, data_dir("sf0.001"), target)
    probs = [F.col(config.prob_col(s)) for s in config.STAGES]
    whole = inputs.processed_reviews(spark, data_dir("sf0.001")).where("stars is not null and not isnan(stars)")
    for prob in probs:
        whole = whole.where(prob.between(0, 1))
    assert table.count() == whole.count() > 0
    assert table.exceptAll(whole.select(table.columns)).count() == 0

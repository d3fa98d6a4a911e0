"""Embedding steps against brute-force numpy, gradient checks of the networks,
and falling losses of distributed training."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickyield.models import networks
from clickyield.operators import sampling
from clickyield.session import materialize


def _matrix(df, col="features"):
    rows = sorted(df.select("row_id", col).collect())
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)


def _numeric_grad(f, p, key, idx, h=1e-6):
    old = p[key][idx]
    p[key][idx] = old + h
    up = f(p)
    p[key][idx] = old - h
    down = f(p)
    p[key][idx] = old
    return (up - down) / (2 * h)


@pytest.mark.parametrize("kind", ["reconstruct", "supervised", "pairs", "vae"])
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12, 6))
    if kind == "vae":
        params = networks.init_vae(6, seed=1)
        x = 1 / (1 + np.exp(-x))

        def loss(p):
            return networks.vae_step(p, x, np.random.default_rng(3), keep=1.0)[0]

        _, grads = networks.vae_step(params, x, np.random.default_rng(3), keep=1.0)
        keys = ["W1", "W3", "W6", "b4"]
    else:
        params = networks.init_autoencoder(6, seed=1)
        y = (rng.random(12) < 0.5).astype(float)
        xb = rng.normal(size=(12, 6))

        def step(p):
            q = {k: v.copy() for k, v in p.items()}
            if kind == "reconstruct":
                return networks.autoencoder_step(q, x)
            if kind == "supervised":
                return networks.supervised_step(q, x, y)
            return networks.pairwise_step(q, x, xb, y)

        def loss(p):
            return step(p)[0]

        _, grads = step(params)
        keys = ["e0_W", "e1_g", "e2_b"] + (["d1_W", "d2_W"] if kind == "reconstruct" else []) + (["h_W"] if kind == "supervised" else [])
    for key in keys:
        for idx in [tuple(rng.integers(0, s) for s in params[key].shape) for _ in range(3)]:
            assert grads[key][idx] == pytest.approx(_numeric_grad(loss, params, key, idx), rel=1e-4, abs=1e-7)


def test_weights_are_added_on_executors(spark, monkeypatch):
    """The average is the same in one step and in several."""
    draw = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, draw.normal(size=4).tolist(), i % 2) for i in range(60)], "row_id long, x array<double>, label int")
    shards = materialize(rows.repartition(6, "row_id").sortWithinPartitions("row_id"), "shards").repartition(6, "row_id").sortWithinPartitions("row_id")
    found = []
    for at_once in (32, 2):
        monkeypatch.setattr(networks, "WEIGHTS_PER_TASK", at_once)
        found.append(networks.train(shards, networks.init_autoencoder(4), "reconstruct", 1))
    assert found[0][1] == pytest.approx(found[1][1])
    assert all(np.allclose(found[0][0][k], found[1][0][k]) for k in found[0][0])


def test_epoch_batches(spark):
    rows = spark.range(1017).withColumnRenamed("id", "row_id")
    deal = lambda df, seed: df.orderBy("epoch", "batch", "place").collect() if seed is None else deal(sampling.epoch_batches(df, "row_id", 3, 50, seed), None)
    found = deal(rows, 1)
    assert found == deal(rows.orderBy(F.rand(4)).repartition(5), 1) != deal(rows, 2)
    orders = [[r["row_id"] for r in found if r["epoch"] == e] for e in (1, 2, 3)]
    assert [(r["epoch"], r["batch"], r["place"]) for r in found] == [(e, b, p) for e in (1, 2, 3) for b in range(1, 21) for p in range(1, 51)]
    for order, following in zip(orders, orders[1:] + [range(1017)]):
        place = {row: i for i, row in enumerate(following)}
        shared = [(i, place[row]) for i, row in enumerate(order) if row in place]
        assert len(set(order)) == 1000 and abs(np.corrcoef(np.array(shared).T)[0, 1]) < 5 / np.sqrt(len(shared))
    assert sampling.epoch_batches(rows.limit(0), "row_id", 3, 50, 1).collect() == []


def _check_neighbours(found, ids, x, k):
    """Every row has k others in falling order, with their real cosines; returns the share that belongs there."""
    length = np.linalg.norm(x, axis=1)
    cosines = x @ x.T / (np.outer(length, length) + 1e-8)
    np.fill_diagonal(cosines, -np.inf)
    at = {row_id: i for i, row_id in enumerate(ids)}
    least = np.sort(cosines, axis=1)[:, -k]
    by_row = {}
    for r in sorted(found, key=lambda r: (r.row_id, r.rank)):
        by_row.setdefault(r.row_id, []).append(r)
    assert set(by_row) == set(at)
    right = 0
    for row_id, rows in by_row.items():
        others = [at[r.similar_id] for r in rows]
        assert [r.rank for r in rows] == list(range(1, k + 1)) and len(set(others)) == k and at[row_id] not in others
        assert np.allclose([r.cosine for r in rows], cosines[at[row_id], others], atol=1e-9)
        order = [(-r.cosine, r.similar_id) for r in rows]
        assert order == sorted(order)
        right += (cosines[at[row_id], others] >= least[at[row_id]] - 1e-9).sum()
    return right / (k * len(ids))


def test_adam_updates_each_weight_by_the_written_rule():
    rng = np.random.default_rng(1)
    shapes = {"W": (3, 2), "b": (2,)}
    params = {k: rng.normal(size=s) for k, s in shapes.items()}
    want, m, v = {k: x.copy() for k, x in params.items()}, dict.fromkeys(shapes, 0.0), dict.fromkeys(shapes, 0.0)
    adam = networks.Adam(lr=0.1)
    for t in (1, 2, 3):
        grads = {k: rng.normal(size=s) for k, s in shapes.items()}
        adam.step(params, grads)
        for k, g in grads.items():
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            want[k] -= 0.1 * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)
    assert all(np.allclose(params[k], want[k], rtol=1e-9) for k in shapes)

"""Small neural encoders trained data-parallel on Spark.

Rows are assigned to shards by a hash of their id and stay on the executors.
Each round broadcasts the current weights; every shard runs one epoch of
mini-batch Adam on its rows inside an Arrow-batched task and returns its
weights and row count.  Tasks add the weights up, in several steps where there
are many shards, so a bounded number of sums reaches the driver, which makes
the average by row count of them (federated averaging).

Two models:

* A mirrored autoencoder: each layer is dense, ReLU, then batch
  normalisation (epsilon 0.001); trained on mean squared reconstruction
  error, then tuned through a two-class softmax head on the code, then on
  labelled row pairs with a cosine margin loss.
* A variational autoencoder: encoder ELU, tanh, then mean and
  ``1e-6 + softplus`` deviation; decoder tanh, ELU, sigmoid; dropout after
  each hidden layer; trained on the negative evidence lower bound of inputs
  scaled to [0, 1].
"""

from __future__ import annotations

import io
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickyield.session import materialize

# Task functions here are shipped with their code, so executors need numpy and
# pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNING_RATE = 0.002
BATCH = 50
BN_EPS = 1e-3
BN_MOMENTUM = 0.99
PAIR_HI, PAIR_LO, COS_EPS = 0.8, 0.2, 1e-8


# ---------------------------------------------------------------------------
# Parameter blobs


def pack(params: dict) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **params)
    return buf.getvalue()


def unpack(blob: bytes) -> dict:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k].copy() for k in z.files}


class Adam:
    """Every step has gradients of the same weights, which are updated as one vector: a call for each would take longer than the arithmetic."""

    def __init__(self, lr: float = LEARNING_RATE, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps, self.t = lr, b1, b2, eps, 0
        self.m = self.v = 0.0

    def step(self, params: dict, grads: dict) -> None:
        self.t += 1
        g = np.concatenate([x.ravel() for x in grads.values()])
        self.m = self.b1 * self.m + (1 - self.b1) * g
        self.v = self.b2 * self.v + (1 - self.b2) * g * g
        mh = self.m / (1 - self.b1**self.t)
        vh = self.v / (1 - self.b2**self.t)
        change, at = self.lr * mh / (np.sqrt(vh) + self.eps), 0
        for k, x in grads.items():
            params[k] -= change[at : at + x.size].reshape(x.shape)
            at += x.size


# ---------------------------------------------------------------------------
# Mirrored autoencoder


def encoder_widths(dim: int, layers: int = 3, ratio: float = 0.5) -> list[int]:
    """Input width, then ``int(2^(layers-1) * ratio * dim)`` halved per layer."""
    first = int(2 ** (layers - 1) * ratio * dim)
    return [dim] + [max(1, first // 2**i) for i in range(layers)]


def init_autoencoder(dim: int, layers: int = 3, ratio: float = 0.5, seed: int = 0) -> dict:
    rng = np.random.default_rng(seed)
    enc = encoder_widths(dim, layers, ratio)
    dec = enc[::-1]
    p: dict = {}
    for side, widths in (("e", enc), ("d", dec)):
        for i in range(len(widths) - 1):
            p[f"{side}{i}_W"] = rng.uniform(-1, 1, (widths[i], widths[i + 1]))
            p[f"{side}{i}_b"] = np.zeros(widths[i + 1])
            if not (side == "d" and i == len(widths) - 2):
                p[f"{side}{i}_g"] = np.ones(widths[i + 1])
                p[f"{side}{i}_beta"] = np.zeros(widths[i + 1])
                p[f"{side}{i}_rm"] = np.zeros(widths[i + 1])
                p[f"{side}{i}_rv"] = np.ones(widths[i + 1])
    p["h_W"] = rng.uniform(-1, 1, (enc[-1], 2))
    p["h_b"] = np.zeros(2)
    p["layers"] = np.array([layers])
    return p


def _n_layers(p: dict, side: str) -> int:
    n = 0
    while f"{side}{n}_W" in p:
        n += 1
    return n


def _bn_forward(x, p, name, train):
    if train:
        mu = x.sum(0) / len(x)
        centred = x - mu
        var = (centred * centred).sum(0) / len(x)
        p[f"{name}_rm"] = BN_MOMENTUM * p[f"{name}_rm"] + (1 - BN_MOMENTUM) * mu
        p[f"{name}_rv"] = BN_MOMENTUM * p[f"{name}_rv"] + (1 - BN_MOMENTUM) * var
    else:
        centred, var = x - p[f"{name}_rm"], p[f"{name}_rv"]
    inv = 1.0 / np.sqrt(var + BN_EPS)
    xhat = centred * inv
    return p[f"{name}_g"] * xhat + p[f"{name}_beta"], (xhat, inv)


def _bn_backward(dy, cache, p, name, grads):
    xhat, inv = cache
    n = dy.shape[0]
    grads[f"{name}_g"] = (dy * xhat).sum(0)
    grads[f"{name}_beta"] = dy.sum(0)
    dxhat = dy * p[f"{name}_g"]
    return inv / n * (n * dxhat - dxhat.sum(0) - xhat * (dxhat * xhat).sum(0))


def _stack_forward(x, p, side, train, linear_last=False):
    caches = []
    n = _n_layers(p, side)
    for i in range(n):
        name = f"{side}{i}"
        a = x @ p[f"{name}_W"] + p[f"{name}_b"]
        if linear_last and i == n - 1:
            caches.append((x, None, None))
            x = a
            continue
        r = np.maximum(a, 0)
        y, bn = _bn_forward(r, p, name, train)
        caches.append((x, a, bn))
        x = y
    return x, caches


def _stack_backward(dy, caches, p, side, grads, linear_last=False):
    n = len(caches)
    for i in reversed(range(n)):
        name = f"{side}{i}"
        x, a, bn = caches[i]
        if not (linear_last and i == n - 1):
            dy = _bn_backward(dy, bn, p, name, grads)
            dy = dy * (a > 0)
        grads[f"{name}_W"] = x.T @ dy
        grads[f"{name}_b"] = dy.sum(0)
        dy = dy @ p[f"{name}_W"].T
    return dy


def encode(p: dict, x: np.ndarray, train: bool = False) -> np.ndarray:
    return _stack_forward(x, p, "e", train)[0]


def affine_code(layers: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Dense layers only, no activation or normalisation in between."""
    for w, b in layers:
        x = x @ w + b
    return x


def autoencoder_step(p: dict, x: np.ndarray) -> tuple[float, dict]:
    grads: dict = {}
    code, ec = _stack_forward(x, p, "e", True)
    y, dc = _stack_forward(code, p, "d", True, linear_last=True)
    diff = y - x
    loss = float((diff**2).mean())
    dy = 2 * diff / diff.size
    dcode = _stack_backward(dy, dc, p, "d", grads, linear_last=True)
    _stack_backward(dcode, ec, p, "e", grads)
    return loss, grads


def supervised_step(p: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
    grads: dict = {}
    code, ec = _stack_forward(x, p, "e", True)
    logits = code @ p["h_W"] + p["h_b"]
    logits -= logits.max(1, keepdims=True)
    prob = np.exp(logits)
    prob /= prob.sum(1, keepdims=True)
    onehot = np.eye(2)[y.astype(int)]
    loss = float(-(onehot * np.log(prob + 1e-12)).sum(1).mean())
    dl = (prob - onehot) / len(x)
    grads["h_W"] = code.T @ dl
    grads["h_b"] = dl.sum(0)
    _stack_backward(dl @ p["h_W"].T, ec, p, "e", grads)
    return loss, grads


def _cos_grad(a, b):
    na, nb = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    den = na * nb + COS_EPS
    d = (a * b).sum(1)
    cos = d / den
    safe_na, safe_nb = np.where(na > 0, na, 1.0), np.where(nb > 0, nb, 1.0)
    da = b / den[:, None] - (d / den**2)[:, None] * (nb / safe_na)[:, None] * a
    db = a / den[:, None] - (d / den**2)[:, None] * (na / safe_nb)[:, None] * b
    return cos, da, db


def pairwise_step(p: dict, xa: np.ndarray, xb: np.ndarray, sim: np.ndarray) -> tuple[float, dict]:
    ga: dict = {}
    gb: dict = {}
    a, ca = _stack_forward(xa, p, "e", True)
    b, cb = _stack_forward(xb, p, "e", True)
    cos, da, db = _cos_grad(a, b)
    loss_v = sim * np.maximum(0, PAIR_HI - cos) + (1 - sim) * np.maximum(0, cos - PAIR_LO)
    dcos = (-sim * (PAIR_HI - cos > 0) + (1 - sim) * (cos - PAIR_LO > 0)) / len(sim)
    _stack_backward(dcos[:, None] * da, ca, p, "e", ga)
    _stack_backward(dcos[:, None] * db, cb, p, "e", gb)
    return float(loss_v.mean()), {k: ga[k] + gb[k] for k in ga}


# ---------------------------------------------------------------------------
# Variational autoencoder


def init_vae(dim: int, ratio: float = 1.0, seed: int = 0) -> dict:
    rng = np.random.default_rng(seed)
    latent = max(1, int(ratio * dim))
    hidden = 2 * latent
    shapes = {"W1": (dim, hidden), "W2": (hidden, hidden), "W3": (hidden, 2 * latent),
              "W4": (latent, hidden), "W5": (hidden, hidden), "W6": (hidden, dim)}
    p: dict = {}
    for k, (i, o) in shapes.items():
        p[k] = rng.normal(0, np.sqrt(1.0 / i), (i, o))
        p["b" + k[1:]] = np.zeros(o)
    p["latent"] = np.array([latent])
    return p


def _elu(a):
    return np.where(a > 0, a, np.expm1(np.minimum(a, 0)))


def _softplus(a):
    return np.logaddexp(0, a)


def _sigmoid(a):
    return 1 / (1 + np.exp(-a))


def vae_encode(p: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    latent = int(p["latent"][0])
    h1 = _elu(x @ p["W1"] + p["b1"])
    h2 = np.tanh(h1 @ p["W2"] + p["b2"])
    out = h2 @ p["W3"] + p["b3"]
    return out[:, :latent], 1e-6 + _softplus(out[:, latent:])


def vae_decode(p: dict, z: np.ndarray) -> np.ndarray:
    g1 = np.tanh(z @ p["W4"] + p["b4"])
    g2 = _elu(g1 @ p["W5"] + p["b5"])
    return _sigmoid(g2 @ p["W6"] + p["b6"])


def vae_step(p: dict, x: np.ndarray, rng: np.random.Generator, keep: float = 0.9) -> tuple[float, dict]:
    latent = int(p["latent"][0])
    n = len(x)

    def drop(h):
        m = (rng.random(h.shape) < keep) / keep
        return h * m, m

    a1 = x @ p["W1"] + p["b1"]
    h1, m1 = drop(_elu(a1))
    a2 = h1 @ p["W2"] + p["b2"]
    h2, m2 = drop(np.tanh(a2))
    out = h2 @ p["W3"] + p["b3"]
    mu, pre = out[:, :latent], out[:, latent:]
    s = 1e-6 + _softplus(pre)
    eps = rng.standard_normal(mu.shape)
    z = mu + s * eps
    a4 = z @ p["W4"] + p["b4"]
    g1, m4 = drop(np.tanh(a4))
    a5 = g1 @ p["W5"] + p["b5"]
    g2, m5 = drop(_elu(a5))
    y = _sigmoid(g2 @ p["W6"] + p["b6"])
    c = np.clip(y, 1e-8, 1 - 1e-8)
    nll = -(x * np.log(c) + (1 - x) * np.log(1 - c)).sum(1)
    kl = 0.5 * (mu**2 + s**2 - np.log(1e-8 + s**2) - 1).sum(1)
    loss = float((nll + kl).mean())
    g: dict = {}
    d6 = (y - x) / n
    g["W6"], g["b6"] = g2.T @ d6, d6.sum(0)
    dg2 = (d6 @ p["W6"].T) * m5
    d5 = dg2 * np.where(a5 > 0, 1.0, np.exp(np.minimum(a5, 0)))
    g["W5"], g["b5"] = g1.T @ d5, d5.sum(0)
    dg1 = (d5 @ p["W5"].T) * m4
    d4 = dg1 * (1 - np.tanh(a4) ** 2)
    g["W4"], g["b4"] = z.T @ d4, d4.sum(0)
    dz = d4 @ p["W4"].T
    dmu = dz + mu / n
    ds = dz * eps + (s - s / (1e-8 + s**2)) / n
    dpre = ds * _sigmoid(pre)
    dout = np.concatenate([dmu, dpre], axis=1)
    g["W3"], g["b3"] = h2.T @ dout, dout.sum(0)
    dh2 = (dout @ p["W3"].T) * m2
    d2 = dh2 * (1 - np.tanh(a2) ** 2)
    g["W2"], g["b2"] = h1.T @ d2, d2.sum(0)
    dh1 = (d2 @ p["W2"].T) * m1
    d1 = dh1 * np.where(a1 > 0, 1.0, np.exp(np.minimum(a1, 0)))
    g["W1"], g["b1"] = x.T @ d1, d1.sum(0)
    return loss, g


# ---------------------------------------------------------------------------
# Distributed training


ROUND_SCHEMA = T.StructType(
    [T.StructField("blob", T.BinaryType()), T.StructField("rows", T.LongType()), T.StructField("loss", T.DoubleType())]
)


def _matrix(batches, col: str) -> np.ndarray:
    parts = []
    for b in batches:
        arr = b.column(col)
        if len(arr):
            flat = arr.flatten().to_numpy(zero_copy_only=False)
            parts.append(flat.reshape(len(arr), -1))
    return np.concatenate(parts) if parts else np.zeros((0, 0))


# Sets of weights that one task adds up; the driver gets as many at most.
WEIGHTS_PER_TASK = 32


def _add_weights(batches):
    """Sum the weights, rows and losses of many shards into one row."""
    total: dict = {}
    rows, loss = 0, 0.0
    for b in batches:
        for blob, n, l in zip(b.column("blob").to_pylist(), b.column("rows").to_pylist(), b.column("loss").to_pylist()):
            rows, loss = rows + n, loss + l
            for k, v in unpack(blob).items():
                total[k] = total.get(k, 0) + v
    if total:
        yield _weights_row(total, rows, loss)


def _weights_row(weights: dict, rows: int, loss: float) -> pa.RecordBatch:
    types = pa.schema([("blob", pa.binary()), ("rows", pa.int64()), ("loss", pa.float64())])
    return pa.RecordBatch.from_pydict({"blob": [pack(weights)], "rows": [rows], "loss": [loss]}, schema=types)


def _train_round(shards: DataFrame, blob: bytes, kind: str, epoch: int, trainable: list[str]) -> dict:
    spark = shards.sparkSession
    bc = spark.sparkContext.broadcast(blob)

    def run(batches):
        from pyspark import TaskContext

        batches = list(batches)
        p = unpack(bc.value)
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng(1000 * epoch + part)
        if kind == "pairs":
            xa, xb = _matrix(batches, "xa"), _matrix(batches, "xb")
            lab = np.concatenate([b.column("similar").to_numpy(zero_copy_only=False) for b in batches]) if batches else np.zeros(0)
            n = len(lab)
        else:
            x = _matrix(batches, "x")
            lab = np.concatenate([b.column("label").to_numpy(zero_copy_only=False) for b in batches]) if batches else np.zeros(0)
            n = len(x)
        opt = Adam()
        order = rng.permutation(n)
        total = 0.0
        steps = 0
        # Batches of about 50, of even sizes, so that every row counts in every round.
        for idx in np.array_split(order, -(-n // BATCH)) if n else []:
            if kind == "reconstruct":
                loss, g = autoencoder_step(p, x[idx])
            elif kind == "supervised":
                loss, g = supervised_step(p, x[idx], lab[idx])
            elif kind == "pairs":
                loss, g = pairwise_step(p, xa[idx], xb[idx], lab[idx].astype(float))
            else:
                loss, g = vae_step(p, x[idx], rng)
            opt.step(p, {k: g[k] for k in trainable if k in g})
            total += loss
            steps += 1
        if n:
            yield _weights_row({k: v * float(n) for k, v in p.items()}, n, total / steps * n)

    sums = materialize(shards.mapInArrow(run, ROUND_SCHEMA), "shard-weights")
    count = sums.count()
    while count > WEIGHTS_PER_TASK:
        count = -(-count // WEIGHTS_PER_TASK)
        sums = materialize(sums.repartition(count).mapInArrow(_add_weights, ROUND_SCHEMA), "shard-weights")
    found = [row for batch in _add_weights(sums.toArrow().to_batches()) for row in batch.to_pylist()]
    bc.unpersist()
    base = unpack(blob)
    if not found:
        return {"params": base, "loss": float("nan")}
    rows = found[0]["rows"]
    mean = {k: v / rows for k, v in unpack(found[0]["blob"]).items()}
    return {"params": mean | {k: base[k] for k in ("layers", "latent") if k in base}, "loss": found[0]["loss"] / rows}


def train(shards: DataFrame, params: dict, kind: str, epochs: int, trainable: list[str] | None = None) -> tuple[dict, list[float]]:
    """Run ``epochs`` rounds of federated averaging; returns weights and the loss per round."""
    trainable = trainable or [k for k in params if k not in ("layers", "latent") and not k.endswith(("_rm", "_rv"))]
    losses = []
    for epoch in range(epochs):
        out = _train_round(shards, pack(params), kind, epoch, trainable)
        params = out["params"]
        losses.append(out["loss"])
    return params, losses


def apply_rows(df: DataFrame, params: dict, fn, in_col: str, out_col: str) -> DataFrame:
    """Map each row's vector through ``fn(params, matrix)`` in Arrow batches."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(pack(params))
    keep = [f for f in df.schema.fields if f.name != in_col]
    schema = T.StructType(keep + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])
    names = [f.name for f in keep]

    def run(batches):
        p = unpack(bc.value)
        for b in batches:
            x = _matrix([b], in_col)
            y = fn(p, x) if len(x) else np.zeros((0, 0))
            cols = [b.column(n) for n in names]
            out = pa.array([row.tolist() for row in y], type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(cols + [out], names=names + [out_col])

    return df.mapInArrow(run, schema)

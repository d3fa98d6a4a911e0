"""Filter audit, online packing and whitening against plain versions, and on odd rows."""

import itertools
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickyield.llm import filter_audit, online_packing, queries, whitening

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    # The copy with NULLs and repeated rows may lie elsewhere.
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def failures(rows):
    """The filters that each (doc_id, text) fails, one after the other."""
    smallest = {}
    for doc_id, text in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, text in rows:
        text = text or ""
        words = text.encode("utf-8", "surrogatepass").split()
        capitals, symbols = (sum(c in some for c in text) for some in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#$%&*|"))
        tests = len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), symbols > 0
        yield {f for f, fails in zip("ABCD", tests) if fails} | ({"E"} if doc_id is not None and doc_id > smallest[text] else set())


def plain_audit(rows, labels):
    parts = defaultdict(list)
    for (doc_id, _, lang), failed in zip(rows, failures([r[:2] for r in rows])):
        parts[lang or ""].append((failed, *labels.get(doc_id, (False, False))))
    out = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                fails = sum(name in d[0] for d in docs)
                alone = sum(d[0] == {name} for d in docs)
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def audited(frame):
    return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in frame.columns[3:]] for r in frame.collect()}


def test_audit_matches_plain_version(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {r["doc_id"]: (r["quality"] == 1, r["toxic"] == 1) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert audited(queries.audit_filters(spark, folder)) == plain_audit([tuple(r) for r in docs], labels)


def test_audit_of_odd_rows(spark):
    """Rows made up for the test: NULLs, repeated rows and ids, copies across languages, and a clashing column."""
    long = " ".join(f"w{i}" for i in range(120))
    rows = [(3, long, "en"), (3, long, "en"), (4, long, "de"), (None, long, "en"), (None, None, None), (1, "", None), (2, None, ""), (5, "A" * 400_000, "en"), (3, "#", "en")]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, lang string, failed int, part string")
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, labels)
    assert audited(filter_audit.audit_filters(counts)) == plain_audit(rows, {3: (True, True)})
    assert filter_audit.audit_filters(filter_audit.failure_counts(docs.limit(0), labels)).collect() == []


def test_swaps_visit_every_order():
    for n in range(1, 7):
        order, seen = list(range(n)), set()
        for k in [None, *filter_audit.plain_changes(n)]:
            if k is not None:
                order[k], order[k + 1] = order[k + 1], order[k]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == len(filter_audit.plain_changes(n)) + 1


def check_packing(rows, docs, capacity=2048):
    """Every id in one piece, pieces without gaps, and next to no padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == capacity or ends[-1] < capacity and int(ends[-1]).bit_count() == 1
    assert set(pieces) == {doc_id for doc_id, _ in docs}
    for doc_id, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    return sequences


def test_packing_keeps_every_id(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    sequences = check_packing(queries.pack_tokens(spark, folder).collect(), docs)
    full = sum(sum(n for _, n in parts) == 2048 for parts in sequences.values())
    assert full > 0.8 * len(sequences)


def test_packing_of_odd_rows(spark, monkeypatch):
    """Rows made up for the test: NULLs, empty and very long texts, repeated rows, and a clashing column."""
    monkeypatch.setattr(online_packing, "OPEN_WINDOWS", 3)
    docs = [(1, None), (2, ""), (3, "word " * 60_000), (None, "no id"), *((i, "some words " * i) for i in range(4, 60))]
    table = spark.createDataFrame([(*d, 9) for d in docs], "doc_id long, text string, length int")
    check_packing(online_packing.pack_tokens(table, TOKENIZER, capacity=256).collect(), docs, 256)
    twice = table.where("doc_id = 50")
    packed = online_packing.pack_tokens(twice.union(twice), TOKENIZER).collect()
    assert sum(r["length"] for r in packed) == 2 * packed[0]["doc_tokens"]
    assert online_packing.pack_tokens(table.limit(0), TOKENIZER).collect() == []


def test_level_with_least_squares():
    """The level chosen is the best by trying each; full windows don't count."""
    draw = np.random.default_rng(1)
    levels = online_packing.Levels(16)
    for size in draw.integers(1, 16, 400).tolist():
        def squares(level):
            count = levels.count.copy()
            count[level] -= level > 0
            count[level + size] += level + size < 16
            return int((count**2).sum())

        possible = [h for h in range(17 - size) if h == 0 or levels.count[h]]
        chosen = levels.choose(size)
        assert chosen in possible and squares(chosen) == min(map(squares, possible))
        levels.move(chosen, size)


def test_whitening_matches_numpy(spark, folder):
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    kept = {r["vec_id"]: r["embedding"] for r in vectors.collect() if r["embedding"] and all(c is not None and math.isfinite(c) for c in r["embedding"])}
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in kept.values()])
    rows = queries.whiten_embeddings(spark, folder).collect()
    assert len(rows) == 8 * len(kept)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :8]
    place = {v: i for i, v in enumerate(kept)}
    found = np.zeros_like(expected)
    n, sums = len(x), x.sum(axis=0)
    for r in rows:
        found[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (n, int(((n * x[place[r["vec_id"]]] - sums) ** 2).sum()))
        assert math.isclose(r["explained"], values[-r["component"]] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found * signs, expected, atol=1e-7)


def test_covariance_is_exact(spark):
    """Large values with small differences, which sums of uncentred products would lose."""
    draw = np.random.default_rng(5).integers(-3, 4, (200, 5))
    x = draw + np.array([10**15, 7, -(10**12), 0, 3 * 10**9])
    table = spark.createDataFrame([(r,) for r in x.tolist()], "x array<long>")
    assert np.allclose(whitening.covariance(table, 200, x.sum(axis=0).tolist()), np.cov(draw.T, bias=True), rtol=1e-14, atol=1e-15)


def test_whitening_of_odd_rows(spark):
    """Rows made up for the test: missing and non-finite entries, other lengths, repeated rows, huge entries, and a clashing column."""
    nan, inf = math.nan, math.inf
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.5, -1.0]), (None, [3.0, 0.0]), (3, None), (4, [1.0, None]), (5, [nan, 0.0]), (6, [0.0, inf]), (7, []), (8, [1.0]), (9, [1e30, 0.0])]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(table).collect()
    assert Counter(r["vec_id"] for r in found) == {1: 4, 2: 2, None: 2}
    assert {r["component"] for r in found} == {1, 2} and all(r["identity_error"] < 1e-9 for r in found)
    equal = whitening.whiten(table.where("vec_id = 1")).collect()
    assert len(equal) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in equal)
    far = spark.createDataFrame([(1, [1e12]), (2, [-1e12])], "vec_id long, embedding array<double>")
    assert all(r["deviation"] is None and math.isclose(abs(r["whitened"]), 1) for r in whitening.whiten(far).collect())
    assert whitening.whiten(table.limit(0)).collect() == []

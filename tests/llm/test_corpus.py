"""Every corpus operator against a plain version over the small tables, and on odd rows."""

import collections
import hashlib
import itertools
import math
import os
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickyield.llm import fingerprints, language_model, lines, mixing, near_duplicates, packing, queries, repeats, rules, token_files
from clickyield.llm.text import shingle_sets, shingles as text_shingles, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    # The copy with NULLs and repeated rows may lie elsewhere.
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").toPandas().astype({"doc_id": "object"}).where(lambda t: t.notna(), None)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Rows made up for the tests: NULLs, empty and long texts, repeated rows and ids, and columns with names the operators use."""
    passage = " ".join(f"w{i}" for i in range(70))
    rows = [
        (1, None, "en", "a", 0),
        (2, "", "en", "a", 0),
        (3, "  \n\t ", None, None, None),
        (4, passage, "en", "a", 1),
        (4, passage, "en", "a", 1),
        (5, "other " + passage + " end", "en", "b", 1),
        (5, "the same id again", "en", "b", 1),
        (None, "no id here", "en", None, 1),
        (6, "x" * 300_000, "en", "a", 1),
        (7, "long " * 60_000, "en", "a", 1),
        (8, "one\ntwo\nthree\nfour", "en", "c", 1),
        (9, "zero\none\n\ntwo\n three \nfive", "en", "c", 1),
    ]
    table = spark.createDataFrame(rows, DOC_SCHEMA)
    clashing = ["size", "copies", "kept", "hash", "start", "root", "n", "at", "word", "suffix", "place", "n_lines", "n_words", "key", "band", "end"]
    return table.withColumns({c: F.lit("mine") for c in clashing})


def words(text):
    return WORD.findall(text or "")


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def rows_by_id(frame):
    out = collections.defaultdict(list)
    for row in frame.collect():
        out[row["doc_id"]].append(row)
    return out


def test_mix_meets_targets(spark, folder, docs):
    found = queries.mix_sources(spark, folder).toPandas()
    assert len(found) == len(docs)
    sizes = collections.Counter()
    for source, text in zip(docs["source"], docs["text"]):
        sizes[source] += len(words(text))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, budget, free = {}, float(sum(sizes.values())), set(names)
    while True:
        level = budget / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        budget -= sum(target[s] for s in full)
        free -= full
    target |= {s: level * weight[s] for s in free}
    longest = found.groupby("source", dropna=False)["size"].max()
    for source, part in found.groupby("source", dropna=False):
        key = None if source != source else source
        assert part["target"].iloc[0] == pytest.approx(target[key])
        assert (part["source_size"] == sizes[key]).all()
        assert abs(part["taken"].sum() - target[key]) <= longest.get(source, found["size"].max())
    assert (found["taken"] <= 3 * found["size"]).all()
    again = queries.mix_sources(spark, folder).toPandas()
    assert sorted(found["taken"]) == sorted(again["taken"]) and found["taken"].sum() == again["taken"].sum()


def test_mix_stops_full_sources(spark):
    rows = [(i, "w " * (10 if i < 4 else 100), "en", "small" if i < 4 else "large", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    weights = spark.createDataFrame([("small", 100), ("large", 1)], "source string, weight int")
    found = mixing.mix_sources(docs, weights).toPandas().set_index("source")
    assert set(found.loc["small", "copies"]) == {3}
    assert found.loc["large", "target"].iloc[0] == pytest.approx(1640 - 120)


def test_lines_lose_later_windows(spark, odd_rows):
    found = rows_by_id(lines.dedupe_lines(odd_rows))
    assert found[8][0]["text"] == "one\ntwo\nthree\nfour"
    assert (found[9][0]["text"], found[9][0]["n_removed"]) == ("zero\nfive", 3)
    assert found[1][0]["text"] is None and found[3][0]["text"] == "  \n\t "
    assert len(found[4]) == 2 and found[9][0]["size"] == "mine"


def test_lines_match_plain_version(spark, folder, docs):
    found = queries.dedupe_lines(spark, folder).toPandas()
    seen, removed = {}, collections.Counter()
    texts = {(i, t) for i, t in zip(docs["doc_id"], docs["text"]) if t}
    by_id = collections.Counter(i for i, _ in texts)
    for doc_id, text in sorted(texts, key=lambda x: (x[0] is not None, x[0])):
        own = [line.strip(" \t\n\v\f\r") for line in text.split("\n")]
        own = [line for line in own if line]
        gone = set()
        for i in range(len(own) - 2):
            first = seen.setdefault(tuple(own[i : i + 3]), (doc_id, text, i))
            start = max(i, first[2] + 3) if first[:2] == (doc_id, text) else i
            if first != (doc_id, text, i):
                gone |= set(range(start, i + 3))
        removed[doc_id] = len(gone)
    for doc_id, n in zip(found["doc_id"], found["n_removed"]):
        if by_id.get(doc_id) == 1:
            assert removed[doc_id] == n, doc_id


def test_packing_keeps_words_and_conflicts(spark, folder, docs):
    found = queries.pack_documents(spark, folder).toPandas()
    assert found["n_words"].sum() == sum(len(words(t)) for t in docs["text"])
    filled = found.groupby("sequence")
    assert (filled["n_words"].sum() + filled["free"].first() == 2048).all()
    assert not found.fillna("none").duplicated(["sequence", "source"]).any()


def test_packing_counts_words_of_one_text_at_a_time():
    """Memory doesn't grow with the texts of a batch."""
    texts = pd.Series([" ".join(f"word{i}" for i in range(n, n + 300)) for n in range(500)] + [None, " "])
    tracemalloc.start()
    found = packing._measure.__wrapped__(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["words"].tolist() == [300] * 500 + [0, 0]
    assert peak < 500_000


def test_packing_parts_near_duplicates(spark, tmp_path):
    """Texts made up for the test: near copies of different sources would fit into one sequence."""
    text = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(text), "en", "a", 0), (2, " ".join(text + ["end"]), "en", "b", 0), (2, "another text", "en", "c", 0), (None, " ".join(["start"] + text), "en", "d", 0)]
    spark.createDataFrame(rows, DOC_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["source"]: r["sequence"] for r in queries.pack_documents(spark, str(tmp_path)).collect()}
    assert len({found[s] for s in "abd"}) == 3 and found["c"] in {found[s] for s in "abd"}


def test_best_fit_takes_tightest_compatible_bin():
    # Made-up items: sizes with (source, group of copies).
    bins, free = packing.best_fit([70, 60, 35, 30, 30], [(0, 0), (1, 1), (2, 0), (3, 3), (1, 4)], 100)
    assert bins == [0, 1, 1, 0, 2] and free == [0, 5, 70]
    sizes = np.random.default_rng(1).integers(1, 100, 400).tolist()
    kinds = [(i % 7, i) for i in range(400)]
    bins, free = packing.best_fit(sizes, kinds, 100)
    open_bins, plain = [], []
    for size, (source, _) in zip(sizes, kinds):
        fits = [(room, b) for b, (room, has) in enumerate(open_bins) if room >= size and source not in has]
        b = min(fits)[1] if fits else len(open_bins)
        open_bins += [] if fits else [(100, set())]
        open_bins[b] = (open_bins[b][0] - size, open_bins[b][1] | {source})
        plain.append(b)
    assert bins == plain


def test_counts_match_plain_version(spark, folder, docs):
    found = queries.judge_quality(spark, folder).drop("kept").collect()
    texts = collections.defaultdict(list)
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        w = words(text)
        runs = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        filled = [line for line in (text or "").split("\n") if words(line)]
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(inside))
        texts[doc_id].append((*counts, len(w) < 20 or 100 * len(inside) > 30 * len(w)))
    for row in found:
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) in texts[row["doc_id"]]


def test_rules_generalise(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 0
    learned = rules.fit_rules(docs, labels.where(training))
    judged = rules.judge(docs, learned).where("not base_failed").join(labels.where(~training), "doc_id").toPandas()
    good, bad = judged[judged["quality"] == 1], judged[judged["quality"] == 0]
    assert len(learned) >= 2 and good["kept"].mean() > 0.99 and bad["kept"].mean() < 0.1


def test_fingerprints(spark, folder, docs):
    found = queries.fingerprint_documents(spark, folder).toPandas()
    assert len(found) == len(docs) and found[["near_edited", "near_next"]].stack().between(0, 1).all()
    if docs["doc_id"].is_unique and docs["doc_id"].notna().all():
        ordered = docs.sort_values("doc_id", ascending=False)
        texts = [t or "" for t in ordered["text"]]
        found = found.set_index("doc_id")
        prints = {}
        for doc_id, text, after in zip(ordered["doc_id"], texts, texts[1:] + texts[:1]):
            edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
            assert found.loc[doc_id, "edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert prints.setdefault(text, found.loc[doc_id, "fingerprint"]) == found.loc[doc_id, "fingerprint"]
        assert found["near_edited"].median() > 0.5 and found["near_next"].median() < 0.05


def test_entropy_matches_plain_version():
    data = ("the theory of everything" * 3 + "\x00" * 50 + "abc é").encode()
    plain = []
    for i in range(len(data) - fingerprints.WIDTH + 1):
        counts = collections.Counter(data[i : i + fingerprints.WIDTH]).values()
        plain.append(-sum(c / fingerprints.WIDTH * math.log2(c / fingerprints.WIDTH) for c in counts) / math.log2(fingerprints.WIDTH))
    assert np.allclose(fingerprints.entropies(data) / 255, plain, atol=1 / 200)
    whole = fingerprints.entropies(data)
    for same in (0, 5, 31, 32, 40, len(data)):
        for end in (b"", b"x", b"another ending of the text"):
            edited = data[:same] + end
            assert (fingerprints.entropies_after_edit(whole, edited, same) == fingerprints.entropies(edited)).all()


def test_token_files_round_trip(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = queries.tokenize_documents(spark, folder).toPandas().sort_values("start")
    assert (found["start"].to_numpy() == np.cumsum([0, *found["n_tokens"][:-1]])).all()
    ids = found["doc_id"].dropna()
    assert ids.is_monotonic_increasing and len(found) == len(docs)
    expected = collections.Counter()
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    assert expected == collections.Counter((None if i != i else i, n, c) for i, n, c in zip(found["doc_id"], found["n_tokens"], found["ids_crc32"]))


def test_elias_fano_access():
    for values in ([5], [0, 0, 0, 7], np.cumsum(np.random.default_rng(3).integers(0, 3000, 2000))):
        code = token_files.EliasFano.encode(np.array(values))
        assert code.values().tolist() == list(values) == [code.select(i) for i in range(len(values))]


def components(sets, percent=80):
    """The smallest id reachable over links between (id, set) pairs."""
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    holders = collections.defaultdict(list)
    for i, (_, items) in enumerate(sets):
        for item in items:
            holders[item].append(i)
    for i, (_, items) in enumerate(sets):
        for j, shared in collections.Counter(j for item in items for j in holders[item] if j < i).items():
            if 100 * shared >= percent * (len(items) + len(sets[j][1]) - shared):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(sets):
        lowest[root(i)] = min(lowest.get(root(i), math.inf), math.inf if doc_id is None else doc_id)
    return [lowest[root(i)] for i in range(len(sets))]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 100])
def test_near_duplicates_match_plain_version(spark, folder, docs, block):
    sets = [(i, shingles(t)) for i, t in zip(docs["doc_id"], docs["text"])]
    expected = collections.Counter((i, len(s), None if c == math.inf else c) for (i, s), c in zip(sets, components(sets)))
    found = near_duplicates.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), block_shingles=block).collect()
    assert collections.Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_signatures_do_not_depend_on_the_other_sets():
    """Texts of 0, 1, 30 and 3,000 words, together and one by one."""
    texts = [None, "a", " ".join(f"w{i}" for i in range(30)), "", " ".join(f"w{i * i % 997}" for i in range(3000)), "b c d e"]
    sets = shingle_sets(texts)
    assert [len(s) for s in sets] == [len(text_shingles(t)) for t in texts]
    for text, own, signature in zip(texts, sets, near_duplicates.super_minhash(sets)):
        assert (own == shingle_sets([text])[0]).all() and (signature == near_duplicates.super_minhash([own])[0]).all()


def test_super_minhash_estimates_similarity():
    rng = np.random.default_rng(4)
    for n, share in ((20, 0.5), (400, 0.8), (5000, 0.3)):
        found = []
        for _ in range(60):
            items = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)
            same = round(2 * share * n / (1 + share))
            a, b = items[:n], items[n - same : 2 * n - same]
            one, other = near_duplicates.super_minhash([a, b])
            found.append((one == other).mean())
        assert np.mean(found) == pytest.approx(same / (2 * n - same), abs=0.02)


# A page made up for the test.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
<article><h1>Head &amp; line</h1><p>First <b>bold</b><br>part.<p>Second&nbsp;one<div class="comments"><p>Nice!</p></div></article>
<aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_language_model(spark, folder, docs):
    found = queries.score_language(spark, folder).toPandas()
    lower = lambda text: [w.encode().lower() for w in words(text)] + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = collections.Counter(t for i, text in zip(docs["doc_id"], docs["text"]) if not held(i) for t in lower(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = collections.defaultdict(list)
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        own = lower(text)
        expected[doc_id].append((len(own), sum(counts[t] > 0 for t in own), sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)))
    assert len(found) == len(docs) and (found["train_tokens"] == total).all()
    for row in found.itertuples():
        doc_id = None if row.doc_id != row.doc_id else row.doc_id
        assert row.held_out == held(doc_id)
        assert any((row.n_tokens, row.n_known) == e[:2] and row.base_score == pytest.approx(e[2]) for e in expected[doc_id])
    unseen = found[found["held_out"]]
    assert unseen["score"].sum() > unseen["base_score"].sum()


def test_forward_recursion_sums_over_paths():
    rng = np.random.default_rng(2)
    k, symbols = language_model.STATES, 5
    model = language_model.Model.of(rng.random(k), rng.random((k, k)), rng.random((symbols, k)))
    sequences = [[0, 3, 1], [2], [4, 4]]
    flat, lengths = np.concatenate(sequences), np.array([3, 1, 2])
    found = language_model.log_likelihood(model, flat, np.cumsum(lengths) - lengths, lengths)
    for sequence, value in zip(sequences, found):
        state = model.start * model.emit[sequence[0]]
        for symbol in sequence[1:]:
            state = (state @ model.move) * model.emit[symbol]
        assert value == pytest.approx(math.log10(state.sum()))
    *_, total = language_model.expected_counts(model, flat, np.cumsum(lengths) - lengths, lengths)
    assert total == pytest.approx(found.sum())


def test_expected_counts_match_all_paths():
    """Every path of states through a short text, weighted by its probability."""
    rng = np.random.default_rng(4)
    k, text = language_model.STATES, [1, 0, 2, 1]
    model = language_model.Model.of(rng.random(k), rng.random((k, k)), rng.random((3, k)))
    start, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros((3, k))
    for path in itertools.product(range(k), repeat=len(text)):
        p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:])) * math.prod(model.emit[x, s] for x, s in zip(text, path))
        start[path[0]] += p
        for a, b in zip(path, path[1:]):
            move[a, b] += p
        for x, s in zip(text, path):
            emit[x, s] += p
    found = language_model.expected_counts(model, np.array(text), np.array([0]), np.array([4]))
    for expected, counts in zip((start, move, emit), found):
        assert np.allclose(counts, expected / start.sum())


def test_training_never_lowers_the_likelihood(spark, docs, monkeypatch):
    """Whole texts in every round, also where one is cut into parts; the little that each state keeps of all symbols counts too."""
    monkeypatch.setattr(language_model, "SETTLED", -1.0)
    texts = [np.array([zlib.crc32(w.lower().encode()) % 300 for w in words(text)] + [language_model.END], "<u2") for text in docs["text"]]
    table = spark.createDataFrame([(t.tobytes(),) for t in texts], "symbols binary")
    models, of = [], language_model.Model.of
    monkeypatch.setattr(language_model.Model, "of", lambda *counts: models.append(of(*counts)) or models[-1])
    _, found = language_model.train(table)
    overall = np.bincount(np.concatenate(texts), minlength=language_model.END + 1) + 0.1
    kept = [20 * (overall / overall.sum() * np.log10(m.emit).T).sum() + 0.1 * (np.log10(m.start).sum() + np.log10(m.move).sum()) for m in models]
    totals = [a + b for a, b in zip(found, kept)]
    assert len(found) == language_model.ROUNDS and all(b > a - 1e-6 * abs(a) for a, b in zip(totals, totals[1:]))
    assert found[-1] > found[0]


def test_repeats_match_plain_version(spark, folder, docs):
    texts = list(dict.fromkeys((i, t) for i, t in zip(docs["doc_id"], docs["text"]) if t))
    places = collections.defaultdict(list)
    for n, (_, text) in enumerate(texts):
        w = words(text)
        for i in range(len(w) - 49):
            places[hash(tuple(w[i : i + 50]))].append((n, i))
    expected = collections.defaultdict(set)
    for where in places.values():
        if len({n for n, _ in where}) > 1:
            for n, i in where:
                expected[texts[n][0]] |= set(range(i, i + 50))
    found, own = collections.defaultdict(set), collections.defaultdict(set)
    for r in queries.find_repeats(spark, folder).collect():
        (own if r["other_id"] == r["doc_id"] else found)[r["doc_id"]] |= set(range(r["start_word"], r["start_word"] + r["n_words"]))
    hit = sum(len(expected[d] & (found[d] | own[d])) for d in expected)
    assert hit == sum(map(len, expected.values()))
    assert sum(len(found[d] - expected[d]) for d in found) <= 0.01 * hit or docs["doc_id"].duplicated().any()


def test_copied_records_keep_common_places():
    """Record-like text made up for the test: fixed words, then one to three that vary."""
    rng = np.random.default_rng(5)
    for case in range(3000):
        fixed = rng.integers(0, 1 << 63, rng.integers(8, 14))
        records = lambda n: np.concatenate([np.r_[fixed, rng.integers(0, 1 << 63, rng.integers(1, 4))] for _ in range(n)])
        passage = records(12)[: rng.integers(60, 121)]
        kept = []
        for _ in range(2):
            before = records(rng.integers(5, 30))
            at = repeats.minimisers(windows(np.concatenate([before, passage, records(10)]).astype(np.uint64), repeats.SEED)) - len(before)
            kept.append({a for a in at.tolist() if 0 <= a <= len(passage) - repeats.SEED})
        assert kept[0] & kept[1], case
    periodic = windows(np.tile(fixed, 1000).astype(np.uint64), repeats.SEED)
    assert len(repeats.minimisers(periodic)) < len(periodic) / 30


def test_repeats_behind_longer_matches(spark):
    """A passage whose copy is not next to it in suffix order: others match further to the right, but not to the left."""
    rows = []
    for cut in range(5, 50, 5):
        passage, tail = [f"p{cut}-{i}" for i in range(60)], [f"t{cut}-{i}" for i in range(30)]
        rows += [(100 * cut, ["x"] + passage + ["y"]), (100 * cut + 1, passage + tail)]
        rows += [(100 * cut + 2 + i, [f"h{i}"] + passage[cut + i :] + tail[: 5 + i]) for i in range(10)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = repeats.repeated_passages(docs).where("doc_id % 100 = 0").collect()
    assert {(r["doc_id"], r["start_word"], r["n_words"]) for r in found} == {(100 * cut, 1, 60) for cut in range(5, 50, 5)}


OPERATORS = {
    "mixing": lambda d: mixing.mix_sources(d, queries.cycled_weights(d)),
    "lines": lines.dedupe_lines,
    "packing": packing.pack,
    "rules": lambda d: rules.judge(d, [(rules.Condition("symbol_share", True, 0.2),)]),
    "fingerprints": fingerprints.fingerprint_edits,
    "near_duplicates": near_duplicates.near_duplicates,
    "language_model": language_model.score_texts,
    "repeats": repeats.repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(odd_rows, name):
    found = OPERATORS[name](odd_rows).collect()
    if name not in ("packing", "repeats"):
        assert len(found) == odd_rows.count()
    else:
        assert {4, 5} <= {r["doc_id"] for r in found}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd_rows, name):
    assert OPERATORS[name](odd_rows.limit(0)).collect() == []

"""The stages of the corpus pipeline, one after the other."""

import collections
import os

import corpus_pipeline
from clickyield.session import materialize


def test_stages_hand_on_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    pieces = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in packed.collect():
        pieces[r["doc_id"]][r["start_word"]].append((r["text"], r["n_words"]))
        assert len(r["text"].split()) >= r["n_words"] > 0 and r["sequence"]
    # A document taken twice has each of its pieces twice.
    expected = collections.Counter((r["doc_id"], r["text"]) for r in docs.collect())
    found = collections.Counter()
    for doc_id, parts in pieces.items():
        for copy in zip(*(parts[start] for start in sorted(parts))):
            found[doc_id, "".join(text for text, _ in copy)] += 1
    assert found == expected


def test_stages_take_odd_rows(spark):
    """Rows made up for the test: NULLs, repeated rows, an empty table and a clashing column."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, None, "a", 1, "x"), (1, text, None, "a", 1, "x"), (None, None, None, None, None, None), (2, "", "en", "b", 0, "y"), (3, text + " more", "en", "b", 0, "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    for docs in (table, table.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, base)
            assert name == "packing" or found.columns == docs.columns
            found.collect()


def test_near_duplicates_share_five_word_runs(spark):
    """Two texts that reach 80 % on four-word runs, but not on five-word runs, both stay."""
    words = [f"word{i}" for i in range(76)]
    texts = [words, words[:20] + ["one"] + words[21:50] + ["two"] + words[51:]]
    runs = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    likeness = [len(a & b) / len(a | b) for a, b in ([runs(t, n) for t in texts] for n in (4, 5))]
    assert likeness[0] >= 0.8 > likeness[1]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").count() == 2


def test_one_row_of_each_group_stays(spark):
    """Rows made up for the test: repeated rows, and an id with two texts of which one is a copy."""
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("word", "other"))
    rows = [(1, text), (1, text), (2, text), (2, other), (2, other), (None, other), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(found) == 3 and set(found) == {(1, text), (2, other), (None, "no id")}

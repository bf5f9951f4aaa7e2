"""Piece models on made-up words: segmentations summed by the forward pass, and held-out accuracy."""

import os

import numpy as np
import pytest

from sheetwright.llm.language import Vocabulary, _spaced, fit, forward, identify


def chance(word, pieces):
    """Sum over all segmentations, by recursion."""
    return 1.0 if not word else sum(p * chance(word[len(k):], pieces) for k, p in pieces.items() if word.startswith(k))


def test_forward_sums_all_segmentations():
    vocabulary = Vocabulary([(p, -1.0, False) for p in ["▁a", "ab", "ba", "▁ab", "bab"]])
    data = np.frombuffer(b"ababbba", np.uint8)
    spaced, to, size = _spaced(data, np.array([0, 4]), np.array([4, 7]))
    chances = np.random.default_rng(0).random((len(vocabulary.hashes), 1))
    got = forward(vocabulary.lattice(spaced, to, size), size, chances)[np.arange(2), size, 0]
    names = {}
    for piece in [bytes([b]) for b in b" ab"] + [b" a", b"ab", b"ba", b" ab", b"bab"]:
        one, at, n = _spaced(np.frombuffer(piece, np.uint8), np.array([0]), np.array([len(piece)]))
        edges = vocabulary.lattice(one[1:].copy(), np.array([0]), np.array([len(piece)]))
        names[piece] = chances[edges[0, len(piece)][1][0], 0]
    assert got == pytest.approx([chance(b" abab", names), chance(b" bba", names)])


def test_tells_languages_apart(spark):
    words = {"xx": "the and of thing ing tion other".split(), "yy": "der und die ung keit schein".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[k], 12)), k) for i, k in enumerate(["xx", "yy"] * 40)]
    vocabulary = Vocabulary([(p, -1.0, False) for p in ["▁the", "ing", "tion", "▁und", "sch", "ung"]])
    languages, chances = fit(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"), vocabulary)
    odd = [(100, None, None), (101, "", None), (102, "12 34", None), (103, "x" * 5000, None)]
    docs = spark.createDataFrame(rows[40:] + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify(docs, vocabulary, languages, chances).collect()}
    assert all(got[i] == k for i, _, k in rows[40:])
    assert got[100] == got[101] == got[102] == "und" and got[103] in languages
    assert identify(docs, vocabulary, *fit(docs.limit(0), vocabulary)).filter("lang_pred <> 'und'").count() == 0


def test_pipeline_runs(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() > 50 and encoded.filter("not restored").count() == 0

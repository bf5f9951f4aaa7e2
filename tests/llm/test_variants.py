"""Spelling variants against plain Python, on words made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetwright.llm import variants


def apart(a, b):
    """Whether exactly one inserted, deleted or replaced letter separates two words."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(words, shortest=7, least=2, dominance=10):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= shortest and c >= least}
    near = {w: [v for v in n if apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= dominance * n[w] else None for w, v in form.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), form[w] and n[form[w]])
    return out


def found(spark, words, **options):
    rows = variants.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("turns", [1, 3])
def test_against_all_pairs(spark, monkeypatch, turns):
    draw = random.Random(1)
    stems = ["".join(draw.choices("abcdéÿ", k=draw.randint(6, 9))) for _ in range(25)]
    words = [None, "", "short", "short", "x" * 20000, "x" * 20000, "x" * 20001, "x" * 20001, "aaaaaaaa", "aaaaaaaa", "aaaaaaa", "aaaaaaa"]
    for stem in stems:
        for _ in range(12):
            i = draw.randrange(len(stem))
            edited = stem[:i] + draw.choice(["", "z", "é", "a", stem[i] + "b"]) + stem[i + 1:]
            words += [edited] * draw.choice([1, 2, 2, 3, 20, 250])
    if turns > 1:
        monkeypatch.setattr(variants, "FILTER_WORDS", len(expected(words)) // turns)
    assert found(spark, words) == expected(words)


def test_chain_of_forms(spark):
    # Each word is ten times as frequent as the one before and one letter from it.
    chain = ["lettera", "letterab", "letterabc", "letterabcd", "letterabcde"]
    words = [w for i, w in enumerate(chain) for _ in range(2 * 4 ** i)]
    assert found(spark, words, dominance=4) == expected(words, dominance=4)
    assert found(spark, words, dominance=4)["lettera"][1] == "letterabcde"


def test_ties_and_empty_table(spark):
    words = ["variant"] * 2 + ["variana"] * 20 + ["varianz"] * 20
    assert found(spark, words)["variant"] == ("variana", "variana", 2, 2, 20)
    assert found(spark, []) == {}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Straßen-BAHNhof2Übergang É", "x"), (2, None, "x"), (3, "", "x"), (None, "lettersß", "x")],
                                 "doc_id long, text string, word string")
    runs = variants.letter_runs(docs, 7)
    assert sorted(r.word for r in runs.collect()) == ["bahnhof", "lettersß", "straßen", "Übergang"]
    assert runs.filter(F.col("doc_id").isNull()).count() == 1

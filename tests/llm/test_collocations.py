"""Phrase mining against plain Python, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from sheetwright.llm import collocations


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows, least, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    listed = {}
    for (lang, w), a in frequent.items():
        if any(k[0] == lang and len(k[1]) > len(w) and 100 * f >= 80 * a
               and any(k[1][i:i + len(w)] == w for i in range(len(k[1]) - len(w) + 1)) for k, f in frequent.items()):
            continue
        cuts = [(2000000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        listed.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return {(lang, i): (p.decode(), -a, l, r, totals[lang], -score) for lang, found in listed.items()
            for i, (score, a, p, l, r) in enumerate(sorted(found)[:best], 1)}


@pytest.mark.parametrize("spacing", [2, 64])
def test_against_plain_counts(spark, monkeypatch, spacing):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", spacing)
    draw = random.Random(spacing)
    words = ["the", "The", "of", "a", "é", "東京", "b", "c", "New", "york", "city", "x\x00y"]
    gaps = [" "] * 8 + ["  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    passage = "".join(w + draw.choice(gaps) for w in draw.choices(words, k=60))
    rows = [(None, "en"), ("", "en"), (" \n.", None), ("a " * 3000, "de"), ("new york city hall " * 40, None), ("of the", "fr")]
    for _ in range(120):
        text = "".join(w + draw.choice(gaps) for w in draw.choices(words, k=draw.randint(1, 80)))
        rows.append((text + draw.choice(["", passage]), draw.choice(["en", "en", None, "und"])))
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, phrase string")
    got = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations.collocations(docs, least=8, best=100).collect()}
    assert got == expected(rows, 8, 100) and len(got) > 100


def test_scores_beyond_64_bits(spark, monkeypatch):
    huge = 1 << 61
    found = spark.createDataFrame([("en", "a", huge), ("en", "b", huge), ("en", "a b", huge - 1)], "lang string, phrase string, f long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda docs, least: (found, found.selectExpr("lang", "f as n").limit(1)))
    row = collocations.collocations(None).first()
    assert (row.phrase, row.score) == ("a b", 2000000 * (huge - 1) // (2 * huge))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0

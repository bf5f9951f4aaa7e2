"""Licence scans against plain Python, on texts made up for the tests."""

import random
import re

import pytest

from sheetwright.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, notices string")
    return {r.doc_id: r for r in licenses.scan_licences(docs).collect()}


def test_phrases_against_a_plain_search(spark):
    draw = random.Random(1)
    phrases = {p: label for label, _, _, ps in licenses.LICENCES for p in ps}
    bits = ["Under the MIT", "license", "CC", "BY-NC", "by", "nc", "sa", "4.0", "Apache License, Version 2", "version", "2.0",
            "GNU General\nPublic License", "é", "東京", "\x7f", "---", "under", "the", "mit"]
    texts = [None, "", " ", "cc by nc", "cc by nc cc by nc sa", "éunder the mit license", "w " * 50000 + "cc-by-nc",
             *["".join(x + draw.choice([" ", ", ", "\n", "-", ""]) for x in draw.choices(bits, k=draw.randint(1, 25))) for _ in range(300)]]
    got = scan(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(lowered(text))
        want = [(at, p, label) for p, label in phrases.items() for at in range(len(words))
                if words[at:at + p.count(" ") + 1] == p.split()]
        assert got[i].n_words == len(words)
        assert sorted((n.word, n.phrase, n.label) for n in got[i].notices) == sorted(want), text


@pytest.mark.parametrize("written, labels, restriction", [
    ("MIT", ["mit"], 0),
    ("(MIT OR GPL-2.0-or-later) AND LGPL-2.1+", ["gpl", "lgpl", "mit"], 1),
    ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", ["cc-by-nc", "gpl", "mit"], 0),
    ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl"], 1),
    ("gpl-2.0 with Linux-syscall-note or agpl-3.0", ["agpl", "gpl"], 1),
    ("MIT and then some words", ["mit"], 0),
    ("Apache-2.0.", ["apache-2"], 0),
    ("MIT AND (GPL-3.0 OR", ["mit"], 0),
    ("LicenseRef-Own AND MIT", ["licenseref-own", "mit"], 3),
    ("(" * 3000 + "MIT" + ")" * 3000, ["mit"], 0),
])
def test_expressions(written, labels, restriction):
    text = f"# SPDX-License-Identifier: {written}\nGPL-3.0".encode()
    _, _, found = licenses.scan_text(text, licenses.notice_automaton())
    assert [(e["word"], e["labels"], e["restriction"]) for e in found] == [(0, labels, restriction)]


@pytest.mark.parametrize("written", ["", "unknown", "OR MIT", "(MIT", ") MIT", "WITH Classpath-exception-2.0"])
def test_no_expression(written):
    text = f"SPDX-License-Identifier: {written}\nMIT".encode()
    assert licenses.scan_text(text, licenses.notice_automaton())[2] == []


def test_random_expressions():
    """Against Python's own evaluation of the same tree."""
    draw = random.Random(2)
    levels = {"MIT": 0, "LGPL-3.0": 1, "GPL-3.0": 2, "CC-BY-NC-4.0": 3}

    def tree(depth):
        if depth == 0 or draw.random() < 0.3:
            name = draw.choice(list(levels))
            return name, levels[name]
        (a, x), (b, y) = tree(depth - 1), tree(depth - 1)
        return (f"({a} OR {b})", min(x, y)) if draw.random() < 0.5 else (f"({a} AND {b})", max(x, y))

    for _ in range(300):
        written, level = tree(5)
        tokens, end = licenses.expression_tokens(written.encode(), 0)
        assert end == len(written) and licenses.evaluate(tokens)[1] == level


def test_empty_table(spark):
    assert scan(spark, []) == {}


def test_documents(spark, data_root):
    rows = licenses.document_licences(spark, f"{data_root}/sf0.01").collect()
    assert {r.score for r in rows} <= {0.0, 0.9, 1.0} and any("gpl" in r.labels.split(",") for r in rows)
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.n_base == 0) == (r.first_word is None) == (r.last_word is None) == (r.base_labels == "")

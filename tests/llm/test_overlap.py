"""Shingle-overlap components against comparing every pair of documents."""

import random

from sheetwright.llm.overlap import overlap_components


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def expected(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_components(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choices(vocabulary, k=40)  # shared by documents that are otherwise different
    texts = [None, "", " \t", "one", "ONE", "one two", "a b c d e", "A b c d e", "a b c d f"]
    for _ in range(25):
        base = draw.choices(vocabulary, k=draw.randint(3, 150)) + passage * draw.randint(0, 1)
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 8)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_components(docs).collect()}
    assert got == expected(texts)


def test_empty_table(spark):
    assert overlap_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0

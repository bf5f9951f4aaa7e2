"""Repeated passages against a search that looks at every string."""

import random
from collections import Counter

from pyspark.sql import functions as F

from sheetwright.llm.passages import remove_repeats


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(r, gone) if not g), len(r), sum(gone), spans))
    return out


def test_all_repeated_strings_go(spark):
    draw = random.Random(5)
    base = ["".join(draw.choice("abcdé ") for _ in range(draw.randint(0, 400))) for _ in range(30)]
    texts = base + [None, "", "x" * 150, "ab" * 90, base[3], base[3]]
    for _ in range(60):  # pieces of earlier texts, some with one character changed
        t = draw.choice(base)
        a = draw.randint(0, max(0, len(t) - 45))
        cut = t[a:a + draw.randint(30, 200)]
        i = draw.randint(0, len(cut))
        texts.append(draw.choice(base)[:50] + (cut[:i] + "Z" + cut[i + 1:] if draw.random() < 0.5 else cut) + draw.choice("xyz"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, 40).collect()}
    for i, want in enumerate(expected(texts, 40)):
        assert rows[i] == want, i


def test_texts_that_share_a_line_gather_in_no_task(spark, monkeypatch):
    draw = random.Random(6)
    line = "".join(draw.choices("abcdefgh", k=60))
    texts = ["".join(draw.choices("abcdefgh", k=100)) + line + "".join(draw.choices("abcdefgh", k=100)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    deal, most = type(docs).repartition, []

    def watched(df, *by):
        out = deal(df, *by)
        most.append(max((r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()), default=0))
        return out

    monkeypatch.setattr(type(docs), "repartition", watched)
    assert {r.n_removed for r in remove_repeats(docs, 40).collect()} <= set(range(60, 70))
    assert max(most) < len(texts)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

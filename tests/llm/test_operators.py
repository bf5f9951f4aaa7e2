"""Corpus operators against plain Python on small rows made up for the tests, odd ones included."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetwright.llm import disclosure, kneser_ney, lines, mixing, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(texts)], SCHEMA)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def spans(text):
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in patterns for m in re.finditer(p, text or "") if ok(m.group())]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    draw = random.Random(1)
    bits = ["a.b@c.de", "x@y", "@", "é", "🙂", "1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567",
            "+1", " ", "\n", "-", "_", "007", "a@b.co_x@d.com", "+", "12345678901234567890", ".", "0.0.0.0", "10.0.0.1", "00.1.2.3"]
    texts = [None, "", "9" * 5000, "a" * 20000, "1-" * 3000, "0.0.0.0 10.0.0.1 00.1.2.3 0256.0.0.1", *["".join(draw.choices(bits, k=draw.randint(1, 12))) for _ in range(300)]]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"]
           for r in disclosure.personal_data(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        assert got[i] == spans(t), t


def test_terms_that_disclose_a_value_of_one_text(spark):
    # A made-up person and address.
    told = "🙂 Quillfeather wrote once\nfrom Harbour street.\nReply to quillfeather@a.example, Quillfeather said. Harbour"
    texts = [told, told, None, "", *[f"Harbour street and words number{i} that others wrote, Reply once. " * 100 for i in range(200)]]
    got = {r.doc_id: [s.value for s in r.spans] for r in disclosure.personal_data(frame(spark, texts)).collect()}
    assert got[0] == got[1] == ["quillfeather@a.example", "Quillfeather", "Quillfeather"]
    assert not any(got[i] for i in range(2, len(texts)))
    spans = disclosure.personal_data(frame(spark, texts)).filter("doc_id = 0").first().spans
    assert all(told[s.start:s.end] == s.value for s in spans)


@pytest.mark.parametrize("others", [20, 3000])
def test_disclosing_terms_do_not_depend_on_corpus_size(spark, others):
    # Made-up people and addresses.
    told = ["Anna lives at Elm. Write to a.k@x.example, Anna K said.", "Alpha bravo charlie +49 30 1234567 delta", "Bo, Bo and Anders: b@y.example Bo",
            "Anders wrote, Anders read", "c@z.example Cy Cy", "c@z.example Cy Dan Dan"]
    texts = [*told, *["Elm lives at write to said and wrote read delta"] * 3, *[f"plain words {i} and more of them" for i in range(others)]]
    words = {t: re.findall(r"[^\W_]+", t) for t in texts}
    kept = list(dict.fromkeys(texts))
    want = {}
    for i, text in enumerate(told):
        base = spans(text)
        values = {text[a:b] for _, a, b in base}
        found = set()
        for value in values:
            holders = [t for t in kept if value in t]
            for w in set(words[text]):
                together, uses = (sum(words[t].count(w) for t in ts) for ts in (holders, kept))
                if len(w) > 1 and together / (uses + 1) >= 2 ** -0.6:
                    found.add(w)
        want[i] = [(m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text) if m.group() in found and not any(a < m.end() and m.start() < b for _, a, b in base)]
    rows = {r.doc_id: r for r in disclosure.sanitised_texts(frame(spark, texts)).filter(f"doc_id < {len(told) + 3}").collect()}
    assert {i: [(s.start, s.end) for s in rows[i].spans if s.kind == "term"] for i in want} == want and sum(map(len, want.values())) > 6
    assert rows[0].sanitised == "[term] lives at Elm. Write to [email], [term] K said." and rows[len(told)].sanitised == texts[len(told)]


def test_quality_measures(spark):
    draw = random.Random(2)
    texts = [None, "", " \n ", "a", "a a a", "a a a a a", "x y z x y z", "l1 a\nl1 a\n\n\nl2 b", "#$% <a>",
             *[" ".join(draw.choices("abc", k=draw.randint(0, 40))) + "\nq\nq" for _ in range(60)]]
    got = {r.doc_id: r for r in quality.measures(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        seen = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        hit = {j + k for j in range(len(w) - 2) if seen[tuple(w[j:j + 3])] > 1 for k in range(3)}
        full = [x for x in (t or "").split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(full) - len(set(full)), len(hit))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t


def test_windows_that_share_most_hash_bits_differ(spark):
    # The windows (147862, 0, 0) and (1574400, 0, 0) have hashes with the same upper 38 bits.
    words = spark.createDataFrame([([147862, 0, 0, 5, 1574400, 0, 0],), ([7, 0, 0, 5, 7, 0, 0],)], "h array<long>")
    assert [r.n for r in words.select(quality.repeated_words(F.col("h")).alias("n")).collect()] == [0, 6]


def test_rules_judge_texts_without_language(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good] * 1000 + [good + "#" * 60]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.apply_rules(docs, labels).filter("kept").collect()}
    assert kept == set(range(1000))


def test_rules_together_spare_good_texts(spark):
    # Every signal is high in some good documents, in others than the next signal.
    draw = random.Random(6)
    names = list(quality.signals())
    rows = []
    for i in range(12_000):
        values = [draw.random() * 0.009 for _ in names]
        if draw.random() < 0.045:
            values[draw.randrange(len(values))] = draw.random()
        rows.append((i, "en" if i % 2 else None, *values))
    good = spark.createDataFrame(rows, ["doc_id", "lang", *names])
    proposed = quality.candidate_cutoffs(good, 0.01).collect()
    assert len(proposed) == 2 * len(quality.STRICTNESS)
    for r in proposed:
        of = [row for row in rows if row[1] == r.of]
        for at, name in enumerate(names):
            fits = [c for c in quality.CUTOFFS if sum(row[2 + at] > c for row in of) <= len(of) * r.strictness * 0.01 / 5]
            assert r.cutoffs[name] == (fits[0] if fits else None)
    cutoffs = {r.of: r.cutoffs for r in quality.proven_cutoffs(good, 0.01, 0.05).collect()}
    assert set(cutoffs) == {"en", None}
    for lang, chosen in cutoffs.items():
        of = [row for row in rows if row[1] == lang]
        gone = sum(any(chosen[name] is not None and row[2 + at] > chosen[name] for at, name in enumerate(names)) for row in of)
        assert 0 < gone <= 0.01 * len(of)


def test_exact_binomial_test(spark):
    cases = [(n, k) for n in (1, 100, 459, 700, 2000) for k in (0, 1, 5, 12) if k <= n]
    got = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality.proven(F.col("n"), F.col("k"), 0.01, 0.01).alias("ok"))
    for r in got.collect():
        chance = sum(math.comb(r.n, i) * 0.01 ** i * 0.99 ** (r.n - i) for i in range(r.k + 1))
        assert r.ok == (chance <= 0.01 and r.k < r.n * 0.01), r


def test_rules_on_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, cutoffs string")
    assert quality.apply_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    texts = [None, "", *["w " * draw.randint(1, 60) for _ in range(400)]]
    rows = mixing.mix_sources(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    taken, sources = Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and r.taken <= 2 * r["size"]
        key = f"s{r.doc_id % 3}" if r.doc_id % 4 else None
        taken[key] += r.taken
        sources[key] = (r.source_size, r.target)
    want, left, open_ = {}, 1.5 * sum(s for s, _ in sources.values()), dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    while open_:
        level = left / sum(open_.values())
        full = [k for k, w in open_.items() if level * w > 2 * sources[k][0]]
        if not full:
            want |= {k: level * w for k, w in open_.items()}
            break
        for k in full:
            want[k] = 2.0 * sources[k][0]
            left -= want[k]
            del open_[k]
    for k, (_, target) in sources.items():
        assert target == pytest.approx(want[k]) and abs(taken[k] - target) <= 30


@pytest.mark.parametrize("text", ["1234 5678", "only letters"])
def test_mix_spreads_any_kind_of_text_over_buckets(spark, monkeypatch, text):
    seen = []
    place = mixing.dense_number
    monkeypatch.setattr(mixing, "dense_number", lambda rows, *args, **named: seen.append(rows.select(named["buckets"][0].alias("b"))) or place(rows, *args, **named))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit("s").alias("source"))
    taken = mixing.mix_sources(docs).agg(F.sum("taken")).first()[0]
    assert abs(taken - 60_000) <= 2
    assert seen[0].groupBy("b").count().agg(F.max("count")).first()[0] < 200


def near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


@pytest.mark.parametrize("paired", [40, 2])
def test_line_dedup(spark, monkeypatch, paired):
    monkeypatch.setattr(lines, "PAIRED_LINES", paired)
    draw = random.Random(4)
    base = ["".join(draw.choices("abcdefé ", k=draw.randint(20, 60))) for _ in range(12)]
    texts = [None, "", "short\nshort", base[0]]
    for _ in range(80):
        out = []
        for _ in range(draw.randint(1, 4)):
            x = draw.choice(base)
            i = draw.randrange(len(x))
            out.append(x[:i] + draw.choice(["", "Z", "Y", x[i], x[i] + "Q"]) + x[i + 1:])
        texts.append("\n".join(out))
    got = {r.doc_id: r for r in lines.dedupe_lines(frame(spark, texts)).collect()}
    seen = []
    for i, t in enumerate(texts):
        kept = []
        for x in (t or "").split("\n"):
            if len(x) < 20 or not any(near(x, y) for y in seen):
                kept.append(x)
            if len(x) >= 20:
                seen.append(x)
        assert (got[i].text or "") == "\n".join(kept), i


def test_fingerprints(spark):
    draw = random.Random(5)
    texts = [None, "", "one", *[" ".join(draw.choices([f"w{i}" for i in range(300)], k=200)) for _ in range(30)]]
    texts += [texts[5], texts[6] + " w1", texts[6] + " w2"]
    rows = {r.doc_id: r for r in simhash.compare_neighbours(frame(spark, texts)).collect()}
    import hashlib
    for i, t in enumerate(texts):
        t, following = t or "", texts[(i + 1) % len(texts)] or ""
        q = len(t) // 4
        assert rows[i].edited_sha256 == hashlib.sha256((t[:len(t) - q] + following[:q]).encode()).hexdigest()
    assert rows[5].fingerprint == rows[len(texts) - 3].fingerprint
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    for i, r in rows.items():
        assert r.n_near == sum((prints[i] ^ p).bit_count() <= 3 for j, p in prints.items() if j != i)
    assert rows[5].n_near >= 1 and rows[6].n_near >= 1
    assert min(rows[i].near_edited for i in range(4, 30)) > max(rows[i].near_next for i in range(4, 30))
    values = [draw.getrandbits(63) for _ in range(50)]
    values += [v ^ sum(1 << b for b in draw.sample(range(63), draw.randint(1, 5))) for v in values]
    pairs = {(r.a, r.b) for r in simhash.within_radius(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert pairs == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}


def test_language_model_sums_to_one(spark):
    texts = ["a b a b c", "b a", None, "", "c c c a b d", "A b e f a b"] * 3
    docs = frame(spark, texts)
    model = kneser_ney.train(docs)
    rows = {r.doc_id: r for r in kneser_ney.score_texts(docs, model).collect()}
    assert rows[0].n_tokens == 6 and rows[2].n_tokens == 1 and rows[0].n_known == 6
    counts = Counter(w.lower() for t in texts for w in (t or "").split()) + Counter({"END": len(texts)})
    total = sum(counts.values())
    want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ["a", "b", "a", "b", "c", "END"])
    assert rows[0].base_score == pytest.approx(want)
    # After "a", the known words and one unknown word share all the probability.
    after = spark.createDataFrame([(i, f"a {w}") for i, w in enumerate(["a", "b", "c", "d", "e", "f", "zz"])] + [(7, "a")], "doc_id long, text string")
    import pyarrow as pa
    column = pa.array([r.text for r in after.orderBy("doc_id").collect()])
    chances = 0.0
    for _, found, offsets in kneser_ney.tokens(column):
        _, scores = model.score(found)
        chances = sum(10 ** scores[o + 1] for o in offsets[:-1])
    assert chances == pytest.approx(1.0)

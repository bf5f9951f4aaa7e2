"""Piece encoding against a plain best-path search, and decoding back, also by the SentencePiece library."""

import os
import random

import pytest
import sentencepiece

from sheetwright.llm.pieces import decode_ids, encode_segments, encode_texts

TEXTS = ["Hello world", "", None, " a  b\n\tc ", "naïve café 東京 🙂 ꙮ", "aaaaaaaaaaaaaaaaaaaaaaaa", "x" * 300 + " end.",
         "The the the.", "    four spaces", "1234567890 +49 30 123", "\n\n", "Hello world", "\x00\x01"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_ids(text, model):
    """The best path found position by position, without cutting the text into segments."""
    pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not model.is_byte(i) and model.get_score(i) < 0}
    text = "▁" + text.replace(" ", "▁") if text else ""
    best = [(0.0, [])]
    for end in range(1, len(text) + 1):
        options = []
        for start in range(max(0, end - 16), end):
            i = pieces.get(text[start:end])
            if i is not None:
                options.append((best[start][0] + model.get_score(i), best[start][1] + [i]))
            elif start == end - 1:
                raw = [model.piece_to_id(f"<0x{b:02X}>") for b in text[start].encode()]
                options.append((best[start][0] - 1e9 - 10, best[start][1] + raw))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_best_path_and_decoding(spark, model_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = encode_texts(docs, model_path).cache()
    rows = {r.doc_id: r for r in encoded.collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for i, text in enumerate(TEXTS):
        assert rows[i].restored and rows[i].n_pieces == len(rows[i].ids)
        assert rows[i].ids == best_ids(text or "", model), text
        assert model.decode(rows[i].ids) == (text or "")
    texts = {r.doc_id: r.text for r in decode_ids(encoded, model_path).collect()}
    assert texts == {i: t or "" for i, t in enumerate(TEXTS)}


def test_empty_table(spark, model_path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string, ids int"), model_path).count() == 0


def test_long_segments(spark):
    # A made-up vocabulary whose pieces never let a segment end.
    pieces = [("<unk>", 0.0, False), *[(f"<0x{b:02X}>", 0.0, True) for b in range(256)],
              ("a", -3.0, False), ("b", -3.5, False), ("ab", -4.0, False), ("ba", -4.2, False), ("aab", -5.0, False), ("bbbb", -6.0, False)]
    draw = random.Random(1)
    segments = ["".join(draw.choices("abc", [5, 5, 1], k=k)) for k in (1, 2, 255, 256, 257, 300, 512, 513, 3000)]
    rows = spark.createDataFrame(list(enumerate(segments)), "h long, segment string")
    got = {r.h: r.ids for r in encode_segments(rows, pieces).collect()}
    scores = {p: (i, s) for i, (p, s, is_byte) in enumerate(pieces) if not is_byte and s}
    for h, text in enumerate(segments):
        best = [(0.0, None, None)]
        for end in range(1, len(text) + 1):
            options = [(best[at][0] + scores[text[at:end]][1], at, scores[text[at:end]][0]) for at in range(max(0, end - 4), end) if text[at:end] in scores]
            best.append(max(options or [(best[end - 1][0] - 16.0, end - 1, 1 + ord(text[end - 1]))], key=lambda o: (o[0], -o[1])))
        ids, at = [], len(text)
        while at:
            ids.append(best[at][2])
            at = best[at][1]
        assert got[h] == ids[::-1], len(text)

"""Licences named in texts, by notice phrases and by licence expressions behind identifier tags.

One Aho-Corasick automaton finds all phrases and tags in a single pass over a text's words, whatever
stands between them. Behind a tag such as ``SPDX-License-Identifier:`` a shunting-yard parser reads
the expression and works out how restrictive it is: of licences joined by ``OR`` the freest may be
chosen, ``AND`` binds to the strictest, and ``WITH`` eases one licence by an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm.hashing import text_chunks
from sheetwright.sources.tables import load

PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED = range(4)

# Label, restriction, identifiers in licence expressions (without version suffixes), notice phrases.
LICENCES = (
    ("mit", PERMISSIVE, ("MIT", "MIT-0", "X11"),
     ("under the mit license", "permission is hereby granted free of charge to any person obtaining a copy")),
    ("apache-2", PERMISSIVE, ("Apache-2.0",), ("apache license version 2", "apache license 2 0")),
    ("bsd", PERMISSIVE, ("BSD-1-Clause", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "0BSD"),
     ("redistribution and use in source and binary forms", "under the bsd license")),
    ("isc", PERMISSIVE, ("ISC",), ("under the isc license",)),
    ("zlib", PERMISSIVE, ("Zlib",), ("under the zlib license",)),
    ("boost", PERMISSIVE, ("BSL-1.0",), ("boost software license",)),
    ("unlicense", PERMISSIVE, ("Unlicense",), ("released into the public domain",)),
    ("cc0", PERMISSIVE, ("CC0-1.0",), ("cc0 1 0 universal",)),
    ("cc-by", PERMISSIVE, ("CC-BY-3.0", "CC-BY-4.0"), ("creative commons attribution 4 0", "cc by 4 0")),
    ("cc-by-sa", WEAK_COPYLEFT, ("CC-BY-SA-3.0", "CC-BY-SA-4.0"), ("creative commons attribution sharealike", "cc by sa")),
    ("cc-by-nc", RESTRICTED, ("CC-BY-NC-3.0", "CC-BY-NC-4.0"), ("creative commons attribution noncommercial", "cc by nc")),
    ("cc-by-nc-sa", RESTRICTED, ("CC-BY-NC-SA-3.0", "CC-BY-NC-SA-4.0"), ("cc by nc sa",)),
    ("cc-by-nc-nd", RESTRICTED, ("CC-BY-NC-ND-3.0", "CC-BY-NC-ND-4.0"), ("cc by nc nd",)),
    ("cc-by-nd", RESTRICTED, ("CC-BY-ND-3.0", "CC-BY-ND-4.0"), ("cc by nd",)),
    ("lgpl", WEAK_COPYLEFT, ("LGPL-2.0", "LGPL-2.1", "LGPL-3.0"), ("gnu lesser general public license", "gnu library general public license")),
    ("mpl-2", WEAK_COPYLEFT, ("MPL-2.0",), ("mozilla public license",)),
    ("epl", WEAK_COPYLEFT, ("EPL-1.0", "EPL-2.0"), ("eclipse public license",)),
    ("gpl", COPYLEFT, ("GPL-1.0", "GPL-2.0", "GPL-3.0"), ("gnu general public license",)),
    ("agpl", COPYLEFT, ("AGPL-3.0",), ("gnu affero general public license",)),
    ("gfdl", COPYLEFT, ("GFDL-1.1", "GFDL-1.2", "GFDL-1.3"), ("gnu free documentation license",)),
    ("all-rights-reserved", RESTRICTED, (), ("all rights reserved",)),
)

# Tags that a licence expression follows after a colon.
TAGS = ("spdx license identifier", "license expression")

_BY_IDENTIFIER = {i.lower().encode(): (label, level) for label, level, ids, _ in LICENCES for i in ids}
_RESTRICTION = {label: level for label, level, _, _ in LICENCES}
_OPERATORS = {b"or": 1, b"and": 2, b"with": 3}
_TOKEN = re.compile(rb"[ \t]*([A-Za-z0-9]+(?:[.:-]+[A-Za-z0-9]+)*\+?|[()])")
_COLON = re.compile(rb"[ \t]*:")
_VERSION_RANGE = re.compile(rb"(?:\+|-only|-or-later)\Z")

# Words are runs of letters and digits, A-Z in lower case, and of all characters beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _licence(token: bytes) -> tuple[str, int] | None:
    """Label and restriction of an identifier; one defined by the document itself counts as restricted."""
    name = token.lower()
    if name.startswith((b"licenseref-", b"documentref-")):
        return name.decode(), RESTRICTED
    return _BY_IDENTIFIER.get(_VERSION_RANGE.sub(b"", name))


def expression_tokens(text: bytes, at: int) -> tuple[list[bytes], int]:
    """Tokens of the longest complete licence expression that starts at ``at``, and its end."""
    tokens: list[bytes] = []
    complete, end, depth, before = 0, at, 0, b"("
    while found := _TOKEN.match(text, at):
        token = found.group(1)
        word = token.lower()
        wants_operand = before == b"(" or before in _OPERATORS
        if token == b"(":
            fits = wants_operand and before != b"with"
        elif token == b")":
            fits = not wants_operand and depth > 0
        elif word in _OPERATORS:
            fits = not wants_operand and (word != b"with" or before == b"licence")
        elif before == b"with":
            fits = b"exception" in word or word.endswith(b"-note")
        else:
            fits = wants_operand and _licence(token) is not None
        if not fits:
            break
        depth += (token == b"(") - (token == b")")
        operand = token not in (b"(", b")") and word not in _OPERATORS
        before = (b"exception" if before == b"with" else b"licence") if operand else word
        tokens.append(token)
        at = found.end()
        if depth == 0 and (operand or token == b")"):
            complete, end = len(tokens), at
    return tokens[:complete], end


def evaluate(tokens: list[bytes]) -> tuple[list[str], int]:
    """Labels and restriction of a complete expression, by the shunting-yard algorithm."""
    labels: set[str] = set()
    values: list[int] = []
    waiting: list[bytes] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(min(left, right) if operator == b"or" else max(left, right) if operator == b"and"
                      else WEAK_COPYLEFT if left == COPYLEFT else left)

    for token in tokens:
        word = token.lower()
        if word in _OPERATORS:
            while waiting and waiting[-1] != b"(" and _OPERATORS[waiting[-1]] >= _OPERATORS[word]:
                apply()
            waiting.append(word)
        elif token == b"(":
            waiting.append(token)
        elif token == b")":
            while waiting[-1] != b"(":
                apply()
            waiting.pop()
        elif waiting and waiting[-1] == b"with":
            values.append(PERMISSIVE)
        else:
            label, level = _licence(token)
            labels.add(label)
            values.append(level)
    while waiting:
        apply()
    return sorted(labels), values[0]


def notice_automaton() -> ahocorasick.Automaton:
    """All notice phrases and tags, as words with a space on both sides."""
    automaton = ahocorasick.Automaton()
    for phrase, label in [(p, label) for label, _, _, phrases in LICENCES for p in phrases] + [(t, None) for t in TAGS]:
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[dict], list[dict]]:
    """Number of words, notices and expressions of one UTF-8 text."""
    spaced = text.translate(_WORD_BYTES)
    words = spaced.split()
    joined = b" " + b" ".join(words) + b" "
    hits = list(automaton.iter(joined.decode("latin-1")))
    if not hits:
        return len(words), [], []
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    notices, expressions, ends = [], [], None
    for last, (phrase, label) in hits:
        word = int(np.searchsorted(gaps, last - len(phrase) - 1))
        if label is not None:
            notices.append({"word": word, "phrase": phrase, "label": label, "restriction": _RESTRICTION[label]})
            continue
        if ends is None:
            solid = np.frombuffer(spaced + b" ", np.uint8) != 32
            ends = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
        colon = _COLON.match(text, int(ends[word + phrase.count(" ")]))
        tokens, end = expression_tokens(text, colon.end()) if colon else ([], 0)
        if tokens:
            labels, restriction = evaluate(tokens)
            expressions.append({"word": word, "expression": text[colon.end():end].strip().decode(), "labels": labels, "restriction": restriction})
    return len(words), notices, expressions


_NOTICES = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string()), ("restriction", pa.int32())]))
_EXPRESSIONS = pa.list_(pa.struct([("word", pa.int64()), ("expression", pa.string()), ("labels", pa.list_(pa.string())), ("restriction", pa.int32())]))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, notices, expressions)`` of every document.

    A notice is a phrase found, with its licence's label and restriction (0 permissive, 1 weak
    copyleft, 2 copyleft, 3 restricted); an expression has the labels in it and the restriction of
    the whole. ``word`` is where each starts, in words from 0. Both are in text order; phrases may
    overlap. Behind a tag the longest complete expression counts; none gives no entry. A null text
    counts as empty. Repeated rows are each returned. An empty table gives an empty result.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = notice_automaton()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                held = data.tobytes()
                found = [scan_text(held[a:b], automaton) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                n_words, notices, expressions = zip(*found)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(found)), "n_words": pa.array(n_words, pa.int64()),
                    "notices": pa.array(notices, _NOTICES), "expressions": pa.array(expressions, _EXPRESSIONS)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, (
        f"doc_id {kind}, n_words long, notices array<struct<word:long,phrase:string,label:string,restriction:int>>, "
        "expressions array<struct<word:long,expression:string,labels:array<string>,restriction:int>>"))


# Phrases that name a licence and its terms outright, counted by themselves.
PLAIN_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document of the folder's ``documents``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the phrases that name a licence
    outright, ``labels`` all notices and expressions. ``restriction`` is the strictest found, null
    without any. ``score`` is how sure it is that the text states a licence: 1 for an expression,
    0.9 for a notice phrase.
    """
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan_licences(load(spark, data_dir, "documents")).withColumn(
        "plain", F.filter("notices", lambda n: n["phrase"].isin(*PLAIN_PHRASES)))
    return found.select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min("plain.word").alias("first_word"), F.array_max("plain.word").alias("last_word"),
        joined(F.col("plain.label")).alias("base_labels"),
        joined(F.concat("notices.label", F.flatten("expressions.labels"))).alias("labels"),
        F.when(F.size("expressions") > 0, 1.0).when(F.size("notices") > 0, 0.9).otherwise(0.0).alias("score"),
        F.array_max(F.concat("notices.restriction", "expressions.restriction")).alias("restriction"))

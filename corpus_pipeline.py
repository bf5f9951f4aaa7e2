"""From raw documents to a training mix of piece ids, in five stages.

Quality rules drop poor documents, repeated lines go, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the mix is encoded. Every
stage works on all that the one before it kept. Stages take and return tables with the columns
of ``documents``; the last returns encoded texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm.lines import dedupe_lines
from sheetwright.llm.mixing import mix_sources
from sheetwright.llm.overlap import overlap_components
from sheetwright.llm.pieces import encode_texts
from sheetwright.llm.quality import apply_rules
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = apply_rules(docs, load(spark, sf_dir, "labels"))
    return docs.join(verdicts.filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those with nothing left are dropped."""
    found = dedupe_lines(docs).filter("n_removed = 0 or text <> ''")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    firsts = overlap_components(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    taken = mix_sources(docs).filter("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, with the vocabulary in the folder named by TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next reads it."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir))
    return docs

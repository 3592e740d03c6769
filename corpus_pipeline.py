"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them in
the same columns; the last one returns token pieces with their places. The
result of every stage is written to the shared checkpoint folder, so that a lost
executor never costs more than the stage at hand. Documents without an id are
never dropped as copies, since nothing tells which of them a mark is for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tubetally.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from tubetally.llm.frames import stored
from tubetally.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are in no language, and fill in missing labels."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest document of every group of equal texts."""
    return docs.join(exact_dedup.mark_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares most of its five-word runs."""
    return docs.join(near_dedup.group_near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("redact secrets", redact_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

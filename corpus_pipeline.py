"""A corpus pipeline: from raw documents to token counts of a clean training set.

Each stage takes the documents that the one before kept. ``run`` writes a stage's
result under the shared checkpoint folder and reads it again for the next, so a lost
executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.llm.byte_bpe import token_digests
from hackney.llm.decontamination import drop_leaking
from hackney.llm.quality import keep_good_documents
from hackney.llm.simhash_dedup import drop_near_duplicates
from hackney.llm.tables import read_table
from hackney.llm.toxicity import drop_toxic
from hackney.session import staged_table

# Fewer than by default, as the earlier stages also use the driver's memory.
FREQUENT_WORDS = 100_000


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are bad or lose too much."""
    return keep_good_documents(docs, length_col="n_chars")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents, as the labelled ones teach."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again as a check."""
    return token_digests(docs, frequent=FREQUENT_WORDS)


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

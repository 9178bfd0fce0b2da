"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before
it has kept. ``run`` writes every stage's result as Parquet to the session's shared work
folder and reads it again for the next, so a lost executor costs no more than one stage.

1. toxicity: documents found toxic go.
2. near_duplicates: one document of each group of near copies stays.
3. personal_data: e-mail addresses, phone numbers and the like are masked.
4. mixing: documents are repeated or thinned to bring sources to their target weights.
5. packing: documents get their places in training sequences.

Repeated rows count as copies, null texts as empty. An empty table gives an empty result,
and columns beside those of ``documents`` are carried along until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import jobs, mixing, pii, sampling, simhash, toxicity
from gradewise.llm.common import saved
from gradewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a network fitted on the labelled ones finds toxic."""
    labels = read_table(spark, data_dir, "labels")
    network = toxicity.fit(sampling.labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_PER_CLASS))
    return docs.where(network.column(docs["text"]) < jobs.DECISION_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.without_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the number of characters up to date."""
    masked = docs.withColumn("text", pii.masked("text", pii.find_spans("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents by source, and shuffle them."""
    return mixing.mix(docs, mixing.repetition_rates(docs), copy_column="__copy").drop("__copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents, repeated ones included, in training sequences."""
    return jobs.pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

"""Corpus jobs over the tables of a data folder, each a function of ``(spark, data_dir)``.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import (
    infilling,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    quality_rules,
    sampling,
    simhash,
    token_files,
    toxicity,
    urls,
)
from gradewise.llm.tokens import vocabulary_path
from gradewise.llm.vector_dedup import near_duplicate_vectors
from gradewise.session import scratch_path
from gradewise.sources.tables import read_table

DECISION_SCORE = 0.3
#: Hosts and paths that are always taken or never.
PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))
INFILLING_SEED = 7
#: One row in so many is searched for, among all others.
QUERY_EVERY = 100


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the labels that is kept for testing."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every whole document, learnt from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2))
    network = toxicity.fit(sampling.labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_PER_CLASS))
    return _decided(docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), network.column("text").alias("score")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every whole document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    vote = quality.NeighbourVote.fit(sampling.labelled_sample(docs, labels, "quality", quality.SAMPLE_PER_CLASS))
    return _decided(docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), vote.column("text").alias("score")))


def _decided(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= DECISION_SCORE).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with sources brought to flatter target weights, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts of the four basic kinds."""
    spans = F.col("spans")
    basic = F.filter(spans, lambda s: s["kind"].isin(*pii.BASE_KINDS))
    counts = [pii.count_of(spans, kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    found = read_table(spark, data_dir, "documents").select("doc_id", pii.find_spans("text").alias("spans"))
    return found.select("doc_id", *counts, F.sha2(pii.written(basic), 256).alias("base_sha256"),
                        pii.written(spans).alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used: by the first fitting rule, else by how links place their host."""
    return urls.judge_pages(read_table(spark, data_dir, "pages"), PAGE_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_table(read_table(spark, data_dir, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    """Places in training sequences for any table of documents; ids are left out."""
    return packing.pack(packing.token_pieces(docs, vocabulary_path(), with_ids=False))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.as_hex("fingerprint").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    table = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % QUERY_EVERY == 0))


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label, and which one of each group is kept."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def stored_tokens(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary files, and list what reading them back gives.

    Files go to ``output``, by default a new folder in the session's shared work folder.
    """
    folder = output or scratch_path(spark, "token-files")
    manifest = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary_path())
    return token_files.read_token_files(spark, folder, manifest, with_ids=False)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of its output and
    of the text restored from it."""
    docs = read_table(spark, data_dir, "documents")
    cut = infilling.fill_in_middle(docs, seed=INFILLING_SEED, rate=100, suffix_first=50)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measurements, the rules it fails, and whether the latest policy keeps it."""
    entries = quality_rules.judged(quality_rules.ledger(read_table(spark, data_dir, "documents")))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          quality_rules.fails(quality_rules.BASE_RULES).alias("base_failed"), "kept", "failed")

"""The corpus operators bound to the tables of one folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    divergence, licenses, lines, neighbours, packing, personal_data, quality_rules, segmentation, simhash, site_quality, toxicity,
    vector_dedup, whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether the fixed rules and the isolation forests keep it."""
    return quality_rules.quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids and scores of the three best segmentations of every document."""
    return segmentation.segment(table(spark, folder, "documents"), n_best=3, all_ids=True)


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by compression distance."""
    return toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    kinds = personal_data.KINDS
    found = personal_data.personal_data(table(spark, folder, "documents"))
    return found.select(
        "document.doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(personal_data.named_spans(kinds), 256).alias("base_sha256"),
        personal_data.named_spans([*kinds, "secret"]).alias("spans"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one."""
    found = lines.dedup_lines(table(spark, folder, "documents"))
    return found.select("document.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), lambda vec_id: vec_id % 20 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.license_scan(table(spark, folder, "documents"))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, given its own text and its site."""
    found = site_quality.site_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("document.doc_id", "p_good", "site_good", "section_good", "score", "kept")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 2048."""
    return packing.pack_documents(table(spark, folder, "documents"))


def vector_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four leading components of all vectors, whitened."""
    return whitening.whitened_vectors(table(spark, folder, "embeddings"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary departs from the other sources and from its language, and in which terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of one label."""
    return vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))

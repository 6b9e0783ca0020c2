"""The corpus operators over a folder of tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm import (
    clustering,
    embedding_dedup,
    filter_audit,
    fingerprints,
    languages,
    licences,
    mixing,
    near_copies,
    packing,
    repeated_passages,
    secret_scan,
    token_counts,
    toxicity,
)
from snapdiff.llm.staging import stage
from snapdiff.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed random fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints with their likeness to an edited copy, and for every fiftieth id how many documents are near."""
    docs = stage(fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents")), "fingerprints")
    asked = docs.filter("doc_id % 50 = 0")
    near = fingerprints.count_near(asked, docs)
    counted = asked.select("doc_id", "fingerprint").join(near, "fingerprint").select("doc_id", (F.col("n_near") - 1).alias("n_near"))
    return docs.join(counted.dropDuplicates(["doc_id"]), "doc_id", "left")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicWords:
    """Trained on the labelled documents outside the held-out third."""
    labels = read_table(spark, tables_dir, "labels").filter(_fold(3) != 1).select("doc_id", "toxic")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.train_on(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = toxicity_model(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum in place of its token ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    model = languages.train_on(docs.filter(_fold(4) != 2))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stood in earlier ones, with a checksum of the words left."""
    rest = repeated_passages.drop_repeats(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable vector, with a checksum of its centroid."""
    found = clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")

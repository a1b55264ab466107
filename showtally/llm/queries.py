"""Queries that run each corpus operator on the full stored tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from showtally.llm import (
    embedding_dedup,
    exact_dedup,
    language_model,
    line_dedup,
    packing,
    passage_dedup,
    simhash_dedup,
    source_mixing,
    toxicity,
)
from showtally.llm.corpus import (
    is_held_out,
    read_documents,
    read_embeddings,
    read_labels,
)

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, marking the largest id in each group as the one to keep."""
    groups = exact_dedup.find_exact_copies(
        read_documents(spark, data_dir), keep="largest"
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_standard_mix(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    documents = read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.fit_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash_dedup.find_near_copies(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a grammar fitted on 80% of the labels."""
    weights = toxicity_weights(spark, data_dir)
    return toxicity.score_toxicity(read_documents(spark, data_dir), weights).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return passage_dedup.remove_passages(
        documents, passage_dedup.find_repeated_passages(documents)
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in five or more sources."""
    documents = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(documents)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return sequence_layout(read_documents(spark, data_dir))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.9) and near-duplicate cluster."""
    return embedding_dedup.find_similar_vectors(read_embeddings(spark, data_dir))


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with round-robin source weights 3, 1 and 2."""
    return source_mixing.plan_mix(documents, (3, 1, 2), total_share=1.5, max_repeats=2)


def toxicity_weights(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Fit the toxicity grammar's weights on the training split of the stored labels."""
    train_labels = read_labels(spark, data_dir).filter(~is_held_out(TOXICITY_FOLDS))
    return toxicity.fit_toxicity(read_documents(spark, data_dir), train_labels)


def sequence_layout(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens, with a checksum of the token ids."""
    return packing.pack_sequences(documents, packing.tokenizer_file(TOKENIZER)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch_id",
        *extra_cols,
    )

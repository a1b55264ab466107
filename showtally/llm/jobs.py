"""Job entry points for the operators. Each maps one input table to its named output tables.

A job that modifies the corpus returns it as ``documents``, ready to be the next job's input, along
with audit tables that record what was done to each document and why.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from showtally.llm import (
    embedding_dedup,
    exact_dedup,
    language_model,
    line_dedup,
    packing,
    passage_dedup,
    secret_scan,
    simhash_dedup,
    source_mixing,
    toxicity,
)
from showtally.llm.neighbor_graph import NNDescentConfig

Tables = dict[str, DataFrame]


def drop_copies(documents: DataFrame) -> Tables:
    """Drop exact duplicates, keeping the smallest id in each group."""
    groups = exact_dedup.find_exact_copies(documents)
    return {
        "documents": exact_dedup.drop_exact_duplicates(documents, groups),
        "copies": groups,
    }


def drop_near_copies(
    documents: DataFrame, *, radius: int = 2, shingle_words: int = 3
) -> Tables:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each group."""
    groups = simhash_dedup.find_near_copies(
        documents, radius=radius, shingle_words=shingle_words
    )
    return {
        "documents": simhash_dedup.drop_near_copies(documents, groups),
        "near_copies": groups,
    }


def cut_passages(
    documents: DataFrame, *, min_words: int = 50, min_identity: float = 0.8
) -> Tables:
    """Remove passages that also appear in an earlier document."""
    passages = passage_dedup.find_repeated_passages(
        documents, min_words=min_words, min_identity=min_identity
    )
    return {
        "documents": passage_dedup.remove_passages(documents, passages),
        "passages": passages,
    }


def cut_boilerplate(
    documents: DataFrame, *, site: str = "source", min_sites: int = 5
) -> Tables:
    """Remove lines shared by many sites from all but the first document that contains them."""
    cleaned = line_dedup.remove_boilerplate(
        documents, site=site, min_sites=min_sites, keep_first=True
    )
    return {"documents": cleaned}


def group_vectors(embeddings: DataFrame, *, threshold: float = 0.9) -> Tables:
    """Group embeddings linked by a cosine similarity of at least ``threshold``."""
    return {
        "similar_vectors": embedding_dedup.find_similar_vectors(
            embeddings, NNDescentConfig(threshold)
        )
    }


def drop_toxic(
    documents: DataFrame, *, labels: str = "", threshold: float = 0.5
) -> Tables:
    """Drop toxic documents, using the built-in weights or weights fitted to a ``labels`` table."""
    spark = documents.sparkSession
    weights = toxicity.PRIOR_WEIGHTS
    if labels:
        weights = toxicity.fit_toxicity(documents, spark.read.parquet(labels))
    return {
        "documents": toxicity.drop_toxic(documents, weights, threshold),
        "toxic": toxicity.score_toxicity(documents, weights).filter(
            col("score") >= threshold
        ),
        "toxicity_weights": spark.createDataFrame(
            weights.items(), "name string, weight double"
        ),
    }


def scan_secrets(documents: DataFrame, *, ledger: str = "") -> Tables:
    """Locate credentials in the documents. Texts already in ``ledger`` are not rescanned."""
    scanned = secret_scan.scan_for_secrets(documents, ledger or None)
    return {"secrets": scanned.select("doc_id", inline("findings"))}


def train_model(
    documents: DataFrame, *, model: str, states: int = 16, steps: int = 2
) -> Tables:
    """Train a language model, save it to a new directory, and score the training documents."""
    fitted_model = language_model.fit_language_model(
        documents, states=states, full_steps=steps
    )
    language_model.save_language_model(fitted_model, model)
    return {"scores": language_model.score_documents(documents, fitted_model)}


def score(documents: DataFrame, *, model: str) -> Tables:
    """Score the documents with a saved language model."""
    loaded_model = language_model.load_language_model(documents.sparkSession, model)
    return {"scores": language_model.score_documents(documents, loaded_model)}


def mix(
    documents: DataFrame,
    *,
    weights: Mapping[str, float],
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> Tables:
    """Upsample and downsample documents to match the given source weights."""
    plan = source_mixing.plan_mix(
        documents, weights, total_share=total_share, max_repeats=max_repeats, seed=seed
    )
    sources = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    return {
        "documents": source_mixing.apply_mix(documents, plan),
        "mix": plan,
        "sources": sources,
    }


def pack(
    documents: DataFrame, *, tokenizer: str, max_length: int = 1024, end_id: int = 0
) -> Tables:
    """Split the documents into training sequences whose lengths are powers of two."""
    sequences = packing.pack_sequences(
        documents,
        tokenizer,
        max_length=max_length,
        end_id=end_id,
        batch_tokens=8 * max_length,
    )
    return {"sequences": sequences}


JOBS = (
    drop_copies,
    drop_near_copies,
    cut_passages,
    cut_boilerplate,
    group_vectors,
    drop_toxic,
    scan_secrets,
    train_model,
    score,
    mix,
    pack,
)

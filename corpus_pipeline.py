"""Turn raw documents into training sequences: filter, clean, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the input table directory. Its
result is materialized to the shared staging directory and read back to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from showtally.llm import line_dedup, queries, simhash_dedup, source_mixing, toxicity
from showtally.llm.corpus import DOCUMENT_COLUMNS, read_documents
from showtally.sources.scratch import delete_staged, tidy


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the fitted grammar classifies as toxic. Null and empty texts are kept."""
    weights = queries.toxicity_weights(spark, sf_dir)
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), weights)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document that contains them.

    This preserves one copy of a widely mirrored article. No rows are dropped, and ``n_chars`` is
    recomputed where the text changed.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), keep_first=True
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return simhash_dedup.drop_near_copies(docs, simhash_dedup.find_near_copies(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times, preserving its id. Texts without words are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return source_mixing.apply_mix(docs, queries.plan_standard_mix(docs)).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence, packing each document copy separately."""
    return queries.sequence_layout(docs, "ids")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, deleting intermediate tables once consumed."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage_fn) in enumerate(STAGES):
        docs, previous_docs = tidy(stage_fn)(spark, docs, sf_dir), docs
        if stage_index:
            delete_staged(previous_docs)
    return docs

"""Corpus table readers and conventions shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, desc, lit, struct

# Words are delimited by ASCII whitespace, consistent with bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document."""
    return _read(spark, data_dir, "documents", DOCUMENT_COLUMNS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human-annotated labels, which cover a subset of the documents."""
    return _read(spark, data_dir, "labels", {"doc_id": "long", "toxic": "int"})


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one embedding per row, preserving the stored precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``n_folds`` assigned by hashing ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def nest_rows(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return documents.select(struct("*").alias("row"), *extra_cols)


def unnest_rows(nested: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`nest_rows`. Result columns overwrite same-named columns or are appended."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return nested.select(row.alias("row")).select("row.*")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``text`` for each ``doc_id``, dropping null ids."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    ranked = df.filter("doc_id IS NOT NULL").withColumn("_place", row_number)
    return ranked.filter("_place = 1").drop("_place")


def filter_by_ids(documents: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and return full rows for each ``doc_id`` in ``selected_ids``."""
    deduplicated = deduplicate_by_id(nest_rows(documents, "doc_id", "text")).drop(
        "text"
    )
    return unnest_rows(
        deduplicated.join(selected_ids.select("doc_id"), "doc_id", "left_semi")
    )


def _read(
    spark: SparkSession, data_dir: str, table: str, columns: dict[str, str]
) -> DataFrame:
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return df.select(*(col(name).cast(dtype) for name, dtype in columns.items()))

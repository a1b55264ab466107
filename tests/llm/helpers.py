"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# The operators' intermediate and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row digest run size position node copies copy origin fingerprint root lines line cut site "
    "row_key blob path rules findings score verdict spans ranges start length word count vector "
    "_key _salt _place odd.name"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, source) rows, adding CONFLICTING_COLUMNS."""
    padded_rows = [(*row, "site")[:3] for row in rows]
    df = spark.createDataFrame(padded_rows, "doc_id long, text string, source string")
    return spark.createDataFrame(df.toArrow()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )


EDGE_CASE_ROWS = [
    (None, "a row without an id", "a"),
    (-(2**63), None, None),
    (2**63 - 1, "", "a"),
    (900, " \t\r\n\v\f", None),
    (901, "Twice the Same ROW", "b"),
    (901, "Twice the Same ROW", "b"),
    (902, "ÄÖ İ no\u00a0break \x1c \x00 😀 e\u0301", "É"),
    (903, generate_text(60_000, seed=903), "b"),
]

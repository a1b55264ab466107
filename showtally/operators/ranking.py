"""Top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

DEFAULT_TOP_K = 10


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per ``by`` group, with a 1-based ``position``.

    For ``k`` up to 1,000, Spark applies a window group limit to each partition before the shuffle,
    so even a heavily skewed group sends few rows to its final task.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if not by:
        return df.orderBy(*order_by).limit(k).withColumn("position", position)
    return df.withColumn("position", position).filter(col("position") <= k)

"""Quarterly airing statistics, parsed from the catalog's air date ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    quarter,
    split,
    substring_index,
    zeroifnull,
)

from showtally.functions.means import SCORE_TOTALS, mean_score, score_totals
from showtally.operators.titles import with_rating
from showtally.sources.scratch import stage_measured

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_DATE = rf"(?:{'|'.join(_MONTHS)}) [1-9][0-9]?, [1-9][0-9]{{3}}"
_AIRING_PATTERN = rf"\A{_DATE}(?: to (?:{_DATE}|\?))?\z"


def build_airing_calendar(titles: DataFrame) -> DataFrame:
    """Count the rows starting, ending and on air per quarter, with the mean score of those on air.

    ``aired`` must be a valid date such as ``Apr 3, 1998``, a range of two dates in order, or a date
    followed by ``to ?``; other rows are dropped. Rows are pre-aggregated by start and end quarter
    before the ranges are exploded into quarters.
    """
    parsed_titles = with_rating(
        titles.filter(col("aired").rlike(_AIRING_PATTERN))
    ).select(
        "score",
        col("aired").endswith("?").alias("ongoing"),
        _parse_date(substring_index("aired", " to ", 1)).alias("start"),
        _parse_date(substring_index("aired", " to ", -1)).alias("end"),
    )
    quarter_ranges, (first_quarter, last_quarter) = stage_measured(
        parsed_titles.filter("start <= end OR ongoing AND start IS NOT NULL")
        .groupBy(
            _quarter_index("start").alias("start"), _quarter_index("end").alias("end")
        )
        .agg(count("*").alias("n_rows"), *score_totals()),
        first=expr("coalesce(min(start), 0)"),
        last=expr("coalesce(max(greatest(start, end)), -1)"),
    )
    quarterly_totals = (
        quarter_ranges.withColumn(
            "quarter", expr(f"explode(sequence(start, coalesce(end, {last_quarter})))")
        )
        .groupBy("quarter")
        .agg(
            expr("sum(IF(quarter = start, n_rows, 0)) AS n_starts"),
            expr("sum(IF(quarter = end, n_rows, 0)) AS n_ends"),
            F.sum("n_rows").alias("n_on_air"),
            *(F.sum(column).alias(column) for column in SCORE_TOTALS),
        )
    )
    quarters = titles.sparkSession.range(first_quarter, last_quarter + 1).toDF(
        "quarter"
    )
    return quarters.join(quarterly_totals, "quarter", "left").select(
        expr("int(quarter DIV 4) AS air_year"),
        expr("int(quarter % 4 + 1) AS air_quarter"),
        *(
            zeroifnull(column).alias(column)
            for column in ("n_starts", "n_ends", "n_on_air")
        ),
        mean_score().alias("avg_score"),
    )


def _parse_date(text: Column) -> Column:
    month, day, year = (get(split(text, ",? "), index) for index in range(3))
    month_number = array_position(lit(_MONTHS), month)
    return concat_ws("-", year, month_number, day).try_cast("date")


def _quarter_index(date_column: str) -> Column:
    return F.year(date_column) * 4 + quarter(date_column) - 1

"""Parse the raw lines of delivered CSV files into catalog rows.

Headers vary between the files of a delivery, which Spark's CSV reader cannot handle in one scan.
These operators instead take a table of ``(file_id, line_no, line_text)`` and join each line to its
file's header, so a file of any size is parsed in parallel across the partitions holding its lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    min_by,
    nullifzero,
    signum,
    size,
    struct,
    transform,
    when,
)

from showtally.functions import text
from showtally.functions.numbers import id_or_null
from showtally.schema import CSV_HEADERS, REQUIRED_COLUMNS

_HEADERS = list(CSV_HEADERS.values())
_REQUIRED_HEADERS = [CSV_HEADERS[column] for column in REQUIRED_COLUMNS]
_LINE_KINDS = ("blank", "unpaired", "headers", "short", "long", "regular")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into one header row. Stage it before joining it to the lines.

    ``slots`` holds the 0-based field index of each catalog column, or null if the header lacks it.
    ``missing_columns`` lists the required columns that are absent. A header with an unpaired quote
    maps no columns.
    """
    has_unpaired_quote = text.has_unpaired_quote("header")
    fields = when(has_unpaired_quote, array()).otherwise(text.line_fields("header"))
    # Prefilter on the largest header line number to avoid sorting the text of any later lines.
    first_line_numbers = lines.groupBy("file_id").agg(F.min("line_no").alias("first"))
    return (
        lines.filter(col("line_no") <= first_line_numbers.agg(F.max("first")).scalar())
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("line_text", "line_no").alias("header"),
        )
        .withColumn("fields", fields)
        .select(
            "file_id",
            col("line_no").alias("header_line_no"),
            has_unpaired_quote.alias("header_unpaired"),
            get("fields", 0).alias("header_first_field"),
            size("fields").alias("header_width"),
            transform(lit(_HEADERS), _field_index).alias("slots"),
            array_except(lit(_REQUIRED_HEADERS), "fields").alias("missing_columns"),
        )
    )


def map_headers_to_columns(headers: DataFrame) -> DataFrame:
    """Return one row per file and expected column, with its field index or null if absent."""
    field_indices = map_from_arrays(lit(_HEADERS), "slots")
    mappings = headers.select(
        "file_id", explode(field_indices).alias("column_name", "field_index")
    )
    is_required = col("column_name").isin(_REQUIRED_HEADERS).alias("required")
    return mappings.select("file_id", "column_name", is_required, "field_index")


def rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with the reason and the missing required headers."""
    return headers.filter("size(missing_columns) > 0").selectExpr(
        "file_id",
        "IF(header_unpaired, 'unpaired quote in header', 'missing columns') AS reason",
        "missing_columns",
    )


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be split into fields because of an unpaired quote."""
    malformed_lines = lines.filter(text.has_unpaired_quote("line_text"))
    return malformed_lines.selectExpr(
        "file_id", "line_no", "'unpaired quote' AS reason", "line_text"
    )


def audit_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count the lines after each file's header, in total and by kind."""
    field_count_diff = size(text.line_fields("line_text")) - col("header_width")
    line_kind = (
        when(col("line_no") == col("header_line_no"), None)
        .when(text.is_blank("line_text"), "blank")
        .when(col("header_unpaired") | text.has_unpaired_quote("line_text"), "unpaired")
        .when(text.first_field("line_text") == col("header_first_field"), "headers")
        .otherwise(
            lit(["short", "regular", "long"])[signum(field_count_diff).cast("int") + 1]
        )
    )
    count_exprs = (
        expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in _LINE_KINDS
    )
    classified_lines = lines.join(headers, "file_id").select(
        "file_id", line_kind.alias("kind")
    )
    # Grouping directly by the join key would force one task per file and prevent skew splitting.
    grouped_by_file = classified_lines.groupBy(struct("file_id").alias("file"))
    audit = grouped_by_file.agg(count("kind").alias("n_lines"), *count_exprs)
    return audit.select("file.file_id", *audit.columns[1:])


def filter_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines, each joined to its file's header.

    A line whose first field matches the header's is treated as a header, regardless of position.
    """
    parseable_lines = lines.filter(
        ~text.is_blank("line_text") & ~text.has_unpaired_quote("line_text")
    )
    joined = parseable_lines.join(headers, "file_id")
    return joined.filter(text.first_field("line_text") != col("header_first_field"))


def parse_catalog_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse all loadable files into normalized catalog columns, keeping the file and line number.

    Empty and missing fields become null. Extra fields and unknown columns are ignored.
    """
    data_lines = filter_data_lines(lines, headers.filter("size(missing_columns) = 0"))
    values = transform(
        text.line_fields("line_text"), lambda field: when(field != "", field)
    )
    column_exprs = (
        f"get(values, get(slots, {index})) AS {column}"
        for index, column in enumerate(CSV_HEADERS)
    )
    return (
        data_lines.withColumn("values", values)
        .selectExpr(*lines.drop("line_text").columns, *column_exprs)
        .withColumn("item_id", id_or_null("item_id"))
    )


def _field_index(header: Column) -> Column:
    return (nullifzero(array_position("fields", header)) - 1).cast("int")

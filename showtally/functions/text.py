"""Text normalization that removes CSV special characters from catalog values.

A semicolon becomes ``!``, a comma inside a value becomes ``/``, and double quotes are stripped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, split, translate


def normalized_value(column: str) -> Column:
    """Normalize a value that has already been split from its line."""
    return translate(column, ';,"', "!/")


def normalized_line(line: str) -> Column:
    """Normalize a CSV line with balanced quotes. Any remaining commas are field delimiters."""
    segments = f"""split(replace(`{line}`, ';', '!'), '"')"""
    unquoted = f"transform({segments}, (piece, i) -> IF(i % 2 = 1, replace(piece, ',', '/'), piece))"
    return expr(f"array_join({unquoted}, '')")


def line_fields(line: str) -> Column:
    """Split a CSV line with balanced quotes into normalized fields, including empty ones."""
    return split(normalized_line(line), ",")


def first_field(line: str) -> Column:
    """Extract the first of :func:`line_fields` without parsing the rest of the line."""
    raw_field = regexp_extract(line, r'\A(?:[^,"]++|"[^"]*+")*+', 0)
    return translate(raw_field, ';,"', "!/")


def has_unpaired_quote(line: str) -> Column:
    """Check whether a line contains an odd number of double quotes."""
    return expr(
        f"""(octet_length(`{line}`) - octet_length(replace(`{line}`, '"'))) % 2 = 1"""
    )


def is_blank(line: str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return expr(f"trim(`{line}`) = ''")

"""Tests for boilerplate removal against exact counts of distinct sites per line."""

from collections import defaultdict

import pytest

from showtally.llm.line_dedup import remove_boilerplate
from tests.compare import assert_rows
from tests.llm.helpers import EDGE_CASE_ROWS, documents


def reference_line_dedup(rows, min_sites: int, keep_first: bool) -> list[tuple]:
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    cleaned_rows = []
    for doc_id, text, site in rows:
        for line in filter(None, map(str.strip, (text or "").split("\n"))):
            sites_by_line[line] |= {site} - {None}
            doc_ids_by_line[line] |= {doc_id} - {None}
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip()]) < min_sites
            or (keep_first and doc_id == min(doc_ids_by_line[line.strip()]))
        ]
        cleaned_rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return cleaned_rows


@pytest.mark.parametrize(
    ("min_sites", "bits", "keep_first"), [(3, 10, True), (100, 6, False)]
)
def test_site_threshold_is_exact_with_low_precision_sketches(
    spark, min_sites, bits, keep_first
):
    # The line "spread n" appears on n sites, for every n up to 300.
    rows = [
        (
            s,
            "\n".join([f"own {s}", "", *(f"spread {n}" for n in range(s + 1, 301))]),
            f"s{s}",
        )
        for s in range(300)
    ]
    rows += [
        (doc_id, "the footer of one large site", "s0") for doc_id in range(1000, 1400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "spread 300\nstays", "s1"),
        (500, "  spread 300\r\n\nspread 2\nspread 99\nspread 300", None),
        (501, "spread 300", "s1"),
        (501, "other text under one id\nspread 300", "s1"),
        (502, "spread 300\nlong\n" * 10_000, "s1"),
    ]
    corpus_df = documents(spark, rows)
    cleaned_df = remove_boilerplate(
        corpus_df, min_sites=min_sites, sketch_bits=bits, keep_first=keep_first
    )
    assert cleaned_df.columns == [*corpus_df.columns, "n_lines", "n_removed"]
    result_df = cleaned_df.select("doc_id", "text", "n_lines", "n_removed")
    assert_rows(result_df, reference_line_dedup(rows, min_sites, keep_first))


def test_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()

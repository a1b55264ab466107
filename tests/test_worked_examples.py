"""Tests for named queries on a small synthetic catalog and CSV input, against hand-computed values."""

import pytest

from showtally.plans.listing import discover_queries
from tests.builders import make_title, write_tables
from tests.compare import assert_rows

DIVISIVE_TITLE_FIELDS = {
    "completed": "50",
    "dropped": "50",
    "votes_3": "5",
    "votes_7": "0",
    "source": "Game",
}
TITLES = [
    make_title(1, genres="A, B", score="8", studios="X, Y", premiered="Fall 2013"),
    make_title(
        2,
        genres="A, A",
        score="6",
        studios="X",
        premiered="Spring 2013",
        **DIVISIVE_TITLE_FIELDS
    ),
    make_title(
        3,
        genres="B/ A, Unknown",
        score="Unknown",
        completed="10",
        premiered="Fall 2014",
    ),
    make_title(4, genres="C", score="9", watching="1,234"),
]
FILES = {
    1: [
        'Name,"a,b",Type,Name',
        " ",
        'x,"y',
        "Name,again",
        "x,y",
        "1,2,3,4,",
        '"1,2",,,',
    ],
    2: ['Name,"Type', "x,y", ""],
}

EXPECTED = {
    "csv_line_audit": [(1, 6, 1, 1, 1, 1, 1, 1), (2, 2, 1, 1, 0, 0, 0, 0)],
    "csv_header_binding": [(1, "Name", True, 0), (1, "Type", False, 2)],
    "catalog_field_profile": [
        ("score", 0, 1, 3, 0, 4, 7),
        ("watching", 0, 0, 3, 1, 2, 5),
        ("aired", 4, 0, 0, 0, 0, None),
    ],
    "strict_number_violations": [(4, "watching", "1,234", 1)],
    "tagged_titles": [
        (1, "8", ["A", "B"], 100),
        (2, "6", ["A", "A"], 100),
        (3, "Unknown", ["B", "A", "Unknown"], 10),
        (4, "9", ["C"], None),
    ],
    "genre_vocabulary": [
        ("A", True, 4, 3),
        ("B", True, 2, 2),
        ("C", True, 1, 1),
        ("Unknown", False, 1, 1),
    ],
    "genre_set_stats": [
        ("A, B", 2, 2, 1, 8.0),
        ("A", 1, 1, 1, 6.0),
        ("C", 1, 1, 1, 9.0),
    ],
    "genre_pooled_ratings": [
        (
            "A",
            [0.0, 0.0, 10.0, *[0.0] * 3, 10.0, *[0.0] * 3],
            20.0,
            5.0,
            6,
            6 * 21 / 31,
            10 / 31,
        ),
        ("B", [*[0.0] * 6, 10.0, *[0.0] * 3], 10.0, 7.0, 6, 6.0, 0.0),
        ("C", [*[0.0] * 6, 5.0, *[0.0] * 3], 5.0, 7.0, 6, 6.0, 0.0),
    ],
    "genre_scores_by_source": [
        ("A", "Manga", 1, 8.0, 1 / 3, 20 / 3),
        ("A", "Game", 2, 6.0, 2 / 3, 20 / 3),
        ("B", "Manga", 1, 8.0, 1.0, 8.0),
        ("C", "Manga", 1, 9.0, 1.0, 9.0),
    ],
    "genre_rankings_by_year": [
        (2013, 1, "A", 3, 100, 20 / 3, 10 + 10 + 20 / 3),
        (2013, 2, "B", 1, 100, 8.0, 10 / 3 + 10 + 8),
        (2014, 1, "A", 1, 10, None, None),
        (2014, 2, "B", 1, 10, None, None),
    ],
    "leading_genre_partners": [("A", 1, "B", 2, 55, 8.0, 28.0)],
    "partners_of_every_genre": [
        ("A", 1, "B", 2, 55, 8.0, 28.0),
        ("B", 1, "A", 2, 55, 8.0, 28.0),
    ],
    "studio_ranking": [("X", 1, 2, 100, 7.0, 27.0), ("Y", 2, 1, 100, 8.0, 23.0)],
    "top_titles_per_genre": [
        ("A", 1, 1, 8.0),
        ("A", 2, 2, 6.0),
        ("B", 1, 1, 8.0),
        ("C", 1, 4, 9.0),
    ],
    "title_standing_in_genre": [
        ("A", 1, 8.0, 2, 1, 0.5),
        ("A", 2, 6.0, 2, 2, 0.0),
        ("B", 1, 8.0, 1, 1, 0.0),
        ("C", 4, 9.0, 1, 1, 0.0),
    ],
}
# These queries return many rows, so only the subset listed in EXPECTED is compared.
ROW_FILTERS = {
    "csv_header_binding": "field_index IS NOT NULL",
    "catalog_field_profile": "field IN ('score', 'watching', 'aired')",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, texts in FILES.items()
        for line_no, text in enumerate(texts, 3 * file_id)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"), titles=TITLES, catalog_lines=lines
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    actual_df = discover_queries()[name](spark, tables).filter(
        ROW_FILTERS.get(name, "true")
    )
    assert_rows(actual_df, EXPECTED[name])

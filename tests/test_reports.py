"""End-to-end tests from CSV input to the eleven report tables, against hand-computed values."""

import pytest

from showtally.errors import RejectedInputError
from showtally.jobs import reports
from showtally.operators import tag_rankings, tag_stats
from showtally.plans.steps import cast_strict
from showtally.schema import REQUIRED_COLUMNS, TITLES
from showtally.sources.published import read_published
from tests.builders import to_csv_text, make_dataframe, make_title
from tests.compare import assert_rows, to_sorted_rows

HEADER = (
    "MAL_ID,Name,Score,Genres,Episodes,Source,Watching,Completed,On-Hold,Dropped,Plan to Watch,"
    "Score-10,Score-9,Score-8,Score-7,Score-6,Score-5,Score-4,Score-3,Score-2,Score-1"
)

# Eight synthetic titles. Vote columns run from 10 down to 1, and the header is repeated on purpose.
CATALOG_CSV = f'''{HEADER}
1,Alpha,9.0,"Action, Comedy",6,Manga,10,60,10,20,0,3.0,1.0,0,0,0,0,0,0,0,0
2,"Beta, the Movie",8.0,"Comedy, Drama",7,Manga,4,11,0,5,5,0,0,2,0,0,0,0,2,0,0
3,Gamma;Zero,8.5,Action,15,Original,0,10,0,1,9,0,0,0,0,0,0,0,0,0,5
4,"Say ""Hi""",7.0,"Action, Comedy, Drama",16,Novel,5,40,5,0,50,0,0,0, 1 ,0,0,0,0,0,0
{HEADER}
5,Epsilon,Unknown,"Comedy, Music",28,Game,1,12,1,1,1{",Unknown" * 10}
6,Zeta,6.0,Unknown,Unknown,Unknown,0,20,0,20,0,1,1,1,1,1,1,1,1,1,1
7,Eta,0,Drama,29,Original,1,1,1,0,0,0,0,0,0,0,0,0,0,0,0
8,Theta,8.0,"Drama, Drama",61,Manga,0,30,0,10,0,0,1,0,0,1,1,0,0,0,0
'''

# One synthetic file per rejection type, keyed by the table that records the rejection.
INVALID_CSV_CASES = {
    "rejected_files": to_csv_text(
        [make_title(9)], [c for c in REQUIRED_COLUMNS if c != "on_hold"]
    ),
    "unreadable_lines": f'{HEADER}\n\n10,"Open quote\n',
    "rejected_rows": to_csv_text(
        [make_title(11, score="n/a", watching="1,234", completed="0")]
    ),
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    (folder / "catalog.csv").write_text(CATALOG_CSV)
    return reports.load_and_publish_reports(
        spark, f"{folder}/catalog.csv", f"{folder}/out", strict=True
    )


def get_ranked_tags(ranking_df) -> list[str]:
    return [tag for _, tag in sorted(ranking_df.select("position", "tag").collect())]


def test_top_titles(published):
    expected = [
        (1, 1, "Alpha", 9.0, 9, 7.2),
        (2, 2, "Beta/ the Movie", 8.0, 7, 5.6),
        (3, 8, "Theta", 8.0, 5, 3.75),
        (4, 4, "Say Hi", 7.0, 6, 6.0),
        (5, 6, "Zeta", 6.0, 5, 2.5),
        (6, 5, "Epsilon", 0.0, 0, 0.0),
    ]
    assert_rows(published["top_titles"], expected)


def test_episode_buckets_include_empty_bucket(published):
    expected = [(0, 2, 7.5), (1, 2, 8.25), (2, 1, 7.0), (3, 0, None), (4, 1, 8.0)]
    assert_rows(published["episode_buckets"], expected)


def test_sources_without_rated_titles_are_excluded(published):
    expected = [
        ("Manga", 3, 25 / 3),
        ("Novel", 1, 7.0),
        ("Original", 1, 8.5),
        ("Unknown", 1, 6.0),
    ]
    assert_rows(published["sources"], expected)


def test_genre_rankings(published):
    expected = [
        (1, "Comedy", 4, 46, 8.0, 24.679245),
        (2, "Action", 3, 53, 8.166667, 24.166667),
        (3, "Drama", 5, 30, 6.2, 21.860377),
        (4, "Music", 1, 15, None, None),
    ]
    assert_rows(
        published["genres_by_composite"].drop("measure"), expected, tolerance=1e-7
    )
    assert get_ranked_tags(published["genres_by_score"]) == [
        "Action",
        "Comedy",
        "Drama",
        "Music",
    ]
    assert get_ranked_tags(published["genres_by_count"]) == [
        "Drama",
        "Comedy",
        "Action",
        "Music",
    ]
    assert get_ranked_tags(published["genres_by_views"]) == [
        "Action",
        "Comedy",
        "Drama",
        "Music",
    ]


def test_partner_metrics_are_normalized_by_partner_maxima(published):
    expected = [(1, "Action", 2, 75, 8.0, 28.0), (2, "Drama", 2, 35, 7.5, 22.166667)]
    assert_rows(
        published["partners_by_composite"].drop("measure"), expected, tolerance=1e-7
    )
    for measure in ("score", "count", "views"):
        assert get_ranked_tags(published[f"partners_by_{measure}"]) == [
            "Action",
            "Drama",
        ]


def test_rerun_is_idempotent_and_quarantines_invalid_input(spark, published, tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in {"catalog": CATALOG_CSV, **INVALID_CSV_CASES}.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content)
    output = f"{tmp_path}/out"
    for _ in range(2):
        reports.load_and_publish_reports(spark, f"{tmp_path}/in", output)

    assert len(published) == 11
    for name, report_df in published.items():
        assert_rows(read_published(spark, output, name), report_df)
    [(file, _, missing_columns)] = to_sorted_rows(
        read_published(spark, output, "rejected_files")
    )
    assert file.endswith("rejected_files.csv") and missing_columns == ["On-Hold"]
    [(file, line_no, _, line)] = to_sorted_rows(
        read_published(spark, output, "unreadable_lines")
    )
    assert file.endswith("unreadable_lines.csv") and (line_no, line) == (
        3,
        '10,"Open quote',
    )
    rejected_df = read_published(spark, output, "rejected_rows").select(
        "line_no", "bad_fields"
    )
    assert_rows(rejected_df, [(2, ["score", "watching"])])


@pytest.mark.parametrize("fault", INVALID_CSV_CASES)
def test_strict_mode_fails_before_publishing_reports(spark, tmp_path, fault):
    (tmp_path / "faulty.csv").write_text(INVALID_CSV_CASES[fault])
    with pytest.raises(RejectedInputError, match=f"1 in .*{fault}"):
        reports.load_and_publish_reports(
            spark, f"{tmp_path}/faulty.csv", f"{tmp_path}/out", strict=True
        )
    assert not (tmp_path / "out" / "top_titles").exists()
    assert not (tmp_path / "out" / "catalog").exists()


def test_strict_mode_validates_only_rows_used_by_report(spark, tmp_path):
    untagged, drama = (
        make_title(2, genres=tag, watching="Unknown") for tag in ("Unknown", "Drama")
    )
    reports.publish_genre_stats(
        make_dataframe(spark, TITLES, [make_title(1), untagged]), None, strict=True
    )

    catalog_df = make_dataframe(
        spark, TITLES, [make_title(1, genres="Comedy, Music"), drama]
    )
    assert reports.publish_partner_rankings(catalog_df, None, strict=True).count() == 4
    with pytest.raises(RejectedInputError, match="watching"):
        reports.publish_genre_rankings(catalog_df, str(tmp_path), strict=True)


def test_audience_totals_may_exceed_64_bits(spark):
    large_audience_df = make_dataframe(
        spark, TITLES, [make_title(completed=str(2**62))] * 5
    )
    assert_rows(tag_stats.tag_stats(large_audience_df), [("Comedy", 5, 2**62, 7.0)])


def test_composite_score_is_null_when_audience_is_zero(spark):
    stats_df = tag_stats.tag_stats(
        make_dataframe(spark, TITLES, [make_title(completed="0")])
    )
    assert tag_rankings.with_composite(stats_df).first()["composite"] is None


def test_unscored_genres_can_be_ranked_first(spark):
    rows = [make_title(1), make_title(2, genres="Teaser", score="Unknown")]
    stats_df = tag_stats.tag_stats(make_dataframe(spark, TITLES, rows))
    assert get_ranked_tags(tag_rankings.get_top_tags(stats_df, "score")) == [
        "Comedy",
        "Teaser",
    ]
    assert get_ranked_tags(
        tag_rankings.get_top_tags(stats_df, "score", nulls_first=True)
    ) == ["Teaser", "Comedy"]


def test_composite_weights_change_ranking(spark):
    rows = [make_title(1), make_title(2), make_title(3, genres="Drama", score="9")]
    stats_df = tag_stats.tag_stats(make_dataframe(spark, TITLES, rows))
    assert get_ranked_tags(tag_rankings.get_top_tags(stats_df, "composite")) == [
        "Comedy",
        "Drama",
    ]
    reweighted_df = tag_rankings.with_composite(
        stats_df, weights=tag_rankings.CompositeWeights(size=1)
    )
    assert get_ranked_tags(tag_rankings.get_top_tags(reweighted_df, "composite")) == [
        "Drama",
        "Comedy",
    ]


def test_strict_casts_fail_on_malformed_tagged_row(spark, odd_tables):
    with pytest.raises(RejectedInputError, match="rejected_rows"):
        cast_strict(spark, odd_tables, strict=True)

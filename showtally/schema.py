"""Schemas and column definitions for the catalog and its feeds."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Placeholder the catalog uses for missing values.
MISSING_VALUE = "Unknown"

RATINGS = tuple(range(1, 11))
VOTES = tuple(f"votes_{rating}" for rating in RATINGS)

# Member counts per list status. The audience is everyone who started the title.
AUDIENCE = ("watching", "completed", "on_hold", "dropped")
COUNTERS = (*AUDIENCE, "plan_to_watch")
REMOVED = "removed"

# Maps catalog column names to CSV header names.
CSV_HEADERS = {
    "item_id": "MAL_ID",
    "name": "Name",
    "score": "Score",
    "genres": "Genres",
    "english_name": "English name",
    "japanese_name": "Japanese name",
    "media_type": "Type",
    "episodes": "Episodes",
    "aired": "Aired",
    "premiered": "Premiered",
    "producers": "Producers",
    "licensors": "Licensors",
    "studios": "Studios",
    "source": "Source",
    "duration": "Duration",
    "age_rating": "Rating",
    "ranked": "Ranked",
    "popularity": "Popularity",
    "members": "Members",
    "favorites": "Favorites",
    "watching": "Watching",
    "completed": "Completed",
    "on_hold": "On-Hold",
    "dropped": "Dropped",
    "plan_to_watch": "Plan to Watch",
    **{f"votes_{rating}": f"Score-{rating}" for rating in RATINGS},
}

# String columns used by the reports. Every CSV file must include these and item_id.
REPORT_COLUMNS = ("name", "score", "genres", "episodes", "source", *COUNTERS, *VOTES)
REQUIRED_COLUMNS = ("item_id", *REPORT_COLUMNS)
TEXT_COLUMNS = tuple(column for column in CSV_HEADERS if column != "item_id")

# The only columns needed to compute genre statistics.
GENRE_COLUMNS = ("genres", "score", *AUDIENCE)

TITLES = StructType(
    [
        StructField("item_id", LongType()),
        *(StructField(column, StringType()) for column in TEXT_COLUMNS),
    ]
)

CATALOG_LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

TITLE_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("item_id", LongType()),
        StructField("captured_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("removed", BooleanType()),
        *(StructField(column, StringType()) for column in REPORT_COLUMNS),
    ]
)

LIST_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("member_id", LongType()),
        StructField("item_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("status", StringType()),
        StructField("vote", IntegerType()),
        StructField("episodes_seen", IntegerType()),
    ]
)

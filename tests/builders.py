"""Test data builders. All rows are synthetic, and many are intentionally malformed."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showtally import schema
from showtally.schema import COUNTERS, CSV_HEADERS, REQUIRED_COLUMNS, VOTES

BASE_TIMESTAMP = datetime(2025, 1, 6, tzinfo=UTC)

SCHEMAS = {
    "titles": schema.TITLES,
    "catalog_lines": schema.CATALOG_LINES,
    "title_updates": schema.TITLE_UPDATES,
    "list_events": schema.LIST_EVENTS,
}

_NAMES = [None, "", " ", "A, B", "A;B", 'Say "Hi"', "back\\slash\\", "two\nlines"]
_NAMES += ["Étoile 🌙", "x" * 5000]
_SCORES = [
    None,
    "",
    "Unknown",
    " Unknown ",
    "n/a",
    "7,45",
    "0",
    "0.00",
    "-0",
    " 7.5\t",
    "75e-1",
]
_SCORES += [
    "NaN",
    "Infinity",
    "1e999",
    "7d",
    "0x1p3",
    "+8.",
    ".5",
    "-2",
    "7.123456789",
    "７",
]
_COUNTS = [
    None,
    "",
    "Unknown",
    "12.0",
    "1,234",
    " 40 ",
    "+11",
    "-3",
    "1e2",
    "0",
    "4000000000",
]
_EPISODES = [
    None,
    "",
    "Unknown",
    "12.0",
    " 12",
    "12\n",
    "+26",
    "-1",
    "12+1",
    "99999999999",
]
_TAGS = (
    ["Comedy"] * 6
    + ["Action", "Drama"] * 3
    + ["Music", "comedy", " Drama", "Unknown", ""]
)
_TAGS += ["A=B", "Café", "Cafe\u0301", "～", "🌙"]
_SOURCES = [None, "", "Manga", "Manga", "manga", "Original", "Original ", "Unknown"]
_PREMIERES = [None, "Fall 2013", "Winter 2013", "Spring 1999"]
_PREMIERES += ["fall 2013", "Fall 2013\n", "Fall 13"]
_STATUSES = [
    *COUNTERS,
    "completed",
    "completed",
    "dropped",
    "removed",
    "Completed",
    "",
    None,
]


def make_title(item_id: int = 1, **overrides: str | None) -> dict:
    """Build a catalog row from valid defaults and the given field overrides."""
    defaults = {
        "name": f"Title {item_id}",
        "score": "7.00",
        "genres": "Comedy",
        "episodes": "12",
    }
    counts = dict.fromkeys((*COUNTERS, *VOTES), "0") | {
        "completed": "100",
        "votes_7": "5",
    }
    return {"item_id": item_id, "source": "Manga", **defaults, **counts, **overrides}


def update(
    update_id: int, item_id: int, day: float, removed: bool = False, **overrides
) -> dict:
    """Build a title update captured and received `day` days after BASE_TIMESTAMP."""
    timestamp = BASE_TIMESTAMP + timedelta(days=day)
    title = {"item_id": item_id} if removed else make_title(item_id, **overrides)
    time_fields = {"captured_at": timestamp, "received_at": timestamp}
    return {"update_id": update_id, "removed": removed, **time_fields, **title}


def event(
    event_id: int,
    member_id: int | None,
    item_id: int,
    status: str | None,
    vote=None,
    day=0.0,
) -> dict:
    """Build a list event that occurred and was received `day` days after BASE_TIMESTAMP."""
    timestamp = BASE_TIMESTAMP + timedelta(days=day)
    entry = {"member_id": member_id, "item_id": item_id, "status": status, "vote": vote}
    return {
        "event_id": event_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        **entry,
    }


def to_csv_text(rows: list[dict], columns=REQUIRED_COLUMNS) -> str:
    """Serialize the given columns of the rows as CSV text with a header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow([CSV_HEADERS.get(column, column) for column in columns])
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue()


def make_dataframe(
    spark: SparkSession, table_schema: StructType, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table_schema, rows), table_schema)


def write_parquet_file(path: Path, table_schema: StructType, rows: list[dict]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(_to_arrow_table(table_schema, rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all four tables as two Parquet files each. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            write_parquet_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                table_schema,
                rows,
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with malformed values, nulls, ties, duplicates and one hot key each."""
    rng = random.Random(seed)
    return {
        "titles": _add_duplicates(rng, [_random_title(rng) for _ in range(300)]),
        "catalog_lines": _random_catalog_lines(rng),
        "title_updates": _add_duplicates(
            rng, [_random_title_update(rng, i) for i in range(200)]
        ),
        "list_events": _add_duplicates(
            rng, [_random_list_event(rng, i) for i in range(900)]
        ),
    }


def _to_arrow_table(table_schema: StructType, rows: list[dict]) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(rows, to_arrow_schema(table_schema))


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_skewed_id(rng: random.Random, max_id: int) -> int:
    return 5 if rng.random() < 1 / 3 else rng.randint(-3, max_id)


def _random_title(rng: random.Random) -> dict:
    def maybe_edge_case(
        value: object, edge_cases: list, probability: float
    ) -> str | None:
        return rng.choice(edge_cases) if rng.random() < probability else str(value)

    def random_tags() -> str | None:
        separator = rng.choice([", "] * 6 + ["/ ", ","])
        return maybe_edge_case(
            separator.join(rng.choices(_TAGS, k=rng.randint(0, 5))), [None], 0.05
        )

    row = make_title(
        _random_skewed_id(rng, 150),
        name=maybe_edge_case(rng.choice("ABC"), _NAMES, 0.3),
        score=maybe_edge_case(
            rng.choice(["7.1", "7.2", "7.30", "9.9", "4.05"]), _SCORES, 0.3
        ),
        genres=random_tags(),
        studios=random_tags(),
        episodes=maybe_edge_case(
            rng.choice([1, 6, 7, 15, 16, 28, 61, 200, 201, 3000]), _EPISODES, 0.2
        ),
        source=rng.choice(_SOURCES),
        premiered=rng.choice(_PREMIERES),
        **{
            column: maybe_edge_case(rng.choice([0, 5, 10, 11, 30]), _COUNTS, 0.06)
            for column in COUNTERS
        },
        **{
            column: maybe_edge_case(rng.choice([0, 0, 2, 2.0, 7]), _COUNTS, 0.1)
            for column in VOTES
        },
    )
    return row | dict.fromkeys(rng.choice([()] * 10 + [COUNTERS, VOTES]), "0")


def _random_arrival_fields(rng: random.Random) -> dict:
    return {"received_at": BASE_TIMESTAMP + timedelta(days=rng.uniform(0, 40))}


def _random_day_offset(rng: random.Random) -> float:
    return rng.choice([-30_000, 0, 1, 6.9999999, 7, 7.5, 9.123456, 13, 28, 29])


def _random_title_update(rng: random.Random, update_id: int) -> dict:
    fields = _random_title(rng) | {"item_id": _random_skewed_id(rng, 200)}
    row = update(
        update_id, day=_random_day_offset(rng), removed=rng.random() < 0.15, **fields
    )
    return row | _random_arrival_fields(rng)


def _random_list_event(rng: random.Random, event_id: int) -> dict:
    member_id = None if rng.random() < 0.05 else _random_skewed_id(rng, 25)
    vote = rng.choice([None, 0, 11, -1, *range(1, 11)])
    item_id = _random_skewed_id(rng, 170)
    status = rng.choice(_STATUSES)
    return event(
        event_id, member_id, item_id, status, vote, _random_day_offset(rng)
    ) | _random_arrival_fields(rng)


def _random_catalog_lines(rng: random.Random) -> list[dict]:
    header_variants = [
        list(CSV_HEADERS),
        rng.sample(list(CSV_HEADERS), len(CSV_HEADERS)),
        ["Remark; quoted, too", *REQUIRED_COLUMNS, "Score"],
        ["", *REQUIRED_COLUMNS],
        [column for column in REQUIRED_COLUMNS if column != "on_hold"],
    ]
    files = []
    for columns in header_variants:
        header, *body = to_csv_text(
            [_random_title(rng) for _ in range(40)], columns
        ).split("\n")
        body += [header, "   ", "\t", body[0], body[1][:25]]
        body += [f"{body[2]},1,2", f'"{body[3]}', "x1,,"]
        files.append([header, *rng.sample(body, len(body))])
    files += [files[0][:1], [f'"{files[0][0]}', *files[0][1:5]], ["", *files[0][:3]]]
    return [
        {"file_id": file_id, "line_no": 3 + 2 * index, "line_text": line}
        for file_id, lines in enumerate(files)
        for index, line in enumerate(lines)
    ]

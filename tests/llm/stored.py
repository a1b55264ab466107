"""Helpers for writing a small test corpus as Parquet tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(data_dir: Path, rows: list[tuple]) -> str:
    """Write (id, text, source) rows as a documents table, along with an empty labels table."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": len(text) if text else None,
        }
        for doc_id, text, source in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(LABELS_SCHEMA.empty_table(), data_dir / "labels.parquet")
    return str(data_dir)

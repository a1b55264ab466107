"""Tests for Arrow batch size limits."""

import pyarrow as pa

from showtally.llm.batches import split_batches_by_bytes, configure_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_only_single_row_batches_exceed_byte_limit():
    batch = pa.record_batch({"text": ["ab", "", "cd", "too long", "é", "xyz"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches_by_bytes([batch], "text", 4)
    ]
    assert chunks == [["ab", "", "cd"], ["too long"], ["é"], ["xyz"]]


def test_lowers_batch_size_only_when_set_to_default(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(MAX_BATCH_BYTES_KEY, "123456b")
    for session in (default_session, custom_session):
        configure_arrow_batch_size(session)
    assert (
        default_session.conf.get(MAX_BATCH_BYTES_KEY),
        custom_session.conf.get(MAX_BATCH_BYTES_KEY),
    ) == ("4000000b", "123456b")

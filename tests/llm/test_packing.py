"""Tests for token IDs against the reference tokenizer, and for lossless sequence packing."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from showtally.llm import token_ids
from showtally.llm.packing import (
    pack_sequences,
    piece_lengths,
    tokenizer_file,
    write_buckets,
)
from tests.llm.helpers import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_PATH = tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = token_ids.BatchEncoder(Path(TOKENIZER_PATH).read_text("utf-8"))
FRAGMENTS = [*"  \n\n\t\u00a0\u0085\u2003.,!'sté×ж中😀\u03017<"]
FRAGMENTS += ["'ll", "...", "word", "<|endoftext|>"]


def plain_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_cache_preserves_token_ids(texts):
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts))] == list(
        map(plain_ids, texts)
    )


def test_encodes_correctly_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(token_ids, "_MAX_REMEMBERED_BYTES", 100)
    for text in (generate_text(600, 1), generate_text(700, 1)):
        assert ENCODER.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Some  Text, in\ntwo lines."
    (ids,) = token_ids.BatchEncoder(Path(path).read_text("utf-8")).encode(
        pa.array([text])
    )
    assert ids.tolist() == plain_ids(text, Tokenizer.from_file(path))


def test_piece_lengths_follow_binary_decomposition():
    assert piece_lengths(2600, 1024) == [1024, 1024, 512, 32, 8]
    assert piece_lengths(1024, 1024) == [1024]
    assert piece_lengths(1, 1024) == [1]


def test_packed_sequences_round_trip_to_documents(spark, tmp_path):
    rows = [(i, generate_text(i * 7, i)) for i in range(60)] + EDGE_CASE_ROWS
    packed_df = pack_sequences(
        documents(spark, rows).repartition(3), TOKENIZER_PATH, batch_tokens=2048
    )
    write_buckets(packed_df, str(tmp_path / "buckets"))
    assert len(list((tmp_path / "buckets").glob("length=*"))) == 11
    sequences = (
        spark.read.parquet(str(tmp_path / "buckets")).orderBy("sequence_id").collect()
    )

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*plain_ids(text), 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert expected == Counter(
        (row["doc_id"], row["doc_tokens"], position, token)
        for row in sequences
        for position, token in enumerate(
            np.frombuffer(row["ids"], "<u4").tolist(), row["start"]
        )
    )

    lengths = [row["length"] for row in sequences]
    assert lengths == sorted(lengths) == [len(row["ids"]) // 4 for row in sequences]
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    batches = defaultdict(list)
    for row in sequences:
        batches[row["batch_id"]].append(row["length"])
    assert all(
        len(set(batch)) == 1 and sum(batch) <= 2048 for batch in batches.values()
    )
    assert sum(sum(batch) < 2048 for batch in batches.values()) <= 3 * 11


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert pack_sequences(documents(spark, []), TOKENIZER_PATH).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents(spark, []), TOKENIZER_PATH, max_length=1000)

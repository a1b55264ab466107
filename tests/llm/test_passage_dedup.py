"""Tests for anchor chaining and for detecting exact and edited duplicate passages."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from showtally.llm import (
    chaining,
    edited_passages,
    extension,
    families,
    kmer_buckets,
    passage_dedup,
)
from showtally.llm.passage_dedup import find_repeated_passages, remove_passages
from tests.llm.helpers import EDGE_CASE_ROWS, documents, generate_text

ANCHORS = st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), unique=True)


@given(ANCHORS)
def test_fenwick_tree_scores_match_quadratic_recurrence(anchors):
    anchors.sort(key=lambda anchor: (anchor[0], -anchor[1]))
    expected = []
    for x, y in anchors:
        predecessor_scores = [
            score - 0.05 * (x - a + y - b)
            for (a, b), score in zip(anchors, expected)
            if a < x and b < y
        ]
        expected.append(1 + max([0, *predecessor_scores]))
    assert chaining.chain_scores(anchors, 0.05)[0] == pytest.approx(expected)


@given(ANCHORS)
def test_each_anchor_belongs_to_one_ascending_chain(anchors):
    chains = list(chaining.find_chains(anchors, max_gap=10))
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    for chain in chains:
        assert all(
            0 < x - a <= 10 and 0 < y - b <= 10
            for (a, b), (x, y) in zip(chain, chain[1:])
        )


@pytest.mark.parametrize("seed", range(20))
def test_nineteen_word_overlap_guarantees_shared_minimizer(seed):
    shared = generate_text(19, seed)
    left, right = (
        set(chaining.minimizers(chaining.word_hashes(text.encode()), 8, 12)[0])
        for text in (
            f"{generate_text(30, 100)} {shared}",
            f"{generate_text(7, 101)} {shared} {generate_text(9, 102)}",
        )
    )
    assert left & right


@given(st.sets(st.integers(0, 60), min_size=1), ANCHORS)
def test_unexplained_stretches_match_uncovered_anchored_windows(
    anchor_positions, ranges
):
    passages = [[start, start + 1 + size % 5] for start, size in ranges[:3]]
    expected = [
        start
        for start in range(70)
        if all(anchor_positions & {n, n + 1, n + 2} for n in range(start, start + 3))
        and all(end <= start or start + 6 <= begin for begin, end in passages)
    ]
    actual = chaining.unexplained_stretches(
        np.array(list(anchor_positions)), passages, 2, 3, 6
    )
    assert [n for start, end in actual for n in range(start, end - 5)] == expected


def test_finds_and_removes_duplicate_passages(spark):
    passage = generate_text(120, 1)
    exactly_fifty = generate_text(50, 2)
    too_short = generate_text(49, 3)
    words = passage.split()
    edited = " ".join(
        [*words[:30], "new", *words[31:60], "a", "b", *words[60:88], *words[90:]]
    )
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        (
            1,
            f"{generate_text(10, 10)} {passage} {generate_text(200, 11)} {exactly_fifty} and {too_short}",
        ),
        (2, f"😀 before\n{passage.upper()}\nafter"),
        (3, f"{generate_text(300, 13)} {edited} end"),
        (4, f"{exactly_fifty} {generate_text(30, 14)} {passage}"),
        (5, f"{generate_text(40, 15)} {too_short} {generate_text(40, 16)}"),
        (6, f"{generate_text(60, 17)} and again {generate_text(60, 17)}"),
        (7, "la " * 300),
        (8, "la " * 200),
        *EDGE_CASE_ROWS,
        (904, long_text + " tail"),
        *((doc_id, f"{passage} own{doc_id}") for doc_id in range(1000, 2100)),
    ]
    corpus = documents(spark, rows)
    passages = find_repeated_passages(corpus)
    assert sorted(map(tuple, passages.filter("doc_id < 8").collect())) == [
        (2, 1, 2, 122, 10, 130, 1.0),
        (3, 1, 300, 420, 10, 130, 117 / 122),
        (4, 1, 0, 50, 330, 380, 1.0),
        (4, 1, 80, 200, 10, 130, 1.0),
    ]

    cleaned = {
        row["doc_id"]: row for row in remove_passages(corpus, passages).collect()
    }
    changed_texts = {
        2: "😀 before\n\nafter",
        3: f"{generate_text(300, 13)}  end",
        4: f" {generate_text(30, 14)} ",
        8: " ",
        904: " tail",
        **{doc_id: f" own{doc_id}" for doc_id in range(1000, 2100)},
    }
    original_texts = {row[0]: row[1] for row in rows if row[0] is not None}
    assert {
        doc_id: row["text"] for doc_id, row in cleaned.items()
    } == original_texts | changed_texts
    assert [tuple(span) for span in cleaned[2]["spans"]] == [(9, 9 + len(passage))]
    assert (cleaned[4]["removed_words"], cleaned[4]["source_ids"]) == (170, [1])
    assert [cleaned[1][name] for name in ("removed_words", "spans", "source_ids")] == [
        0,
        [],
        [],
    ]


def test_finds_passage_when_all_seeds_first_occur_in_short_excerpts(spark):
    passage = generate_text(90, 1)
    phrase = "a b c d e "
    words = passage.split()
    rows = [
        (n, f"{generate_text(60, 100 + n)} {' '.join(words[n : n + 40])}")
        for n in range(0, 60, 10)
    ]
    rows += [(100, passage), (101, f"{generate_text(5, 2)} {passage}"), (102, passage)]
    rows += [(200, phrase * 6), (201, phrase * 40), (202, phrase * 40)]
    corpus = documents(spark, rows)
    cleaned = remove_passages(corpus, find_repeated_passages(corpus)).filter(
        "removed_words > 0"
    )
    removals = cleaned.select("doc_id", "removed_words", "source_ids").collect()
    assert sorted(map(tuple, removals)) == [
        (101, 90, [100]),
        (102, 90, [100]),
        (202, 200, [201]),
    ]


def test_finds_edited_passage_despite_earlier_short_excerpts(spark):
    words = generate_text(90, 1).split()
    rows = [
        (n, f"{generate_text(60, 100 + n)} {' '.join(words[n : n + 40])}")
        for n in range(0, 60, 10)
    ]
    # Substitute one word so that no exact 50-word match remains.
    rows += [
        (100, " ".join(words)),
        (101, " ".join([generate_text(5, 2), *words[:45], "x", *words[46:]])),
    ]
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert list(map(tuple, actual)) == [(101, 100, 5, 95, 0, 90, 89 / 90)]


def test_finds_passages_with_evenly_spaced_edits(spark):
    # Synthetic copies with a substitution, insertion or deletion every few words.
    rows, expected = [], {}
    for case_id, (interval, edit_type, _) in enumerate(
        product((4, 5, 7, 9, 11, 19), range(3), range(4))
    ):
        words = generate_text(interval * (60 // interval + 1), case_id).split()
        source = []
        copy = []
        for start in range(0, len(words), interval):
            source += [f"old{case_id}"] * (start > 0 and edit_type != 1) + words[
                start : start + interval
            ]
            copy += [f"new{case_id}"] * (start > 0 and edit_type != 2) + words[
                start : start + interval
            ]
        rows.append((case_id, " ".join([generate_text(20, 1000 + case_id), *source])))
        rows.append(
            (100 + case_id, " ".join([*copy, generate_text(20, 2000 + case_id)]))
        )
        expected[100 + case_id] = len(copy)
    corpus = documents(spark, rows)
    cleaned = remove_passages(corpus, find_repeated_passages(corpus)).filter(
        "removed_words > 0"
    )
    assert dict(cleaned.select("doc_id", "removed_words").collect()) == expected


def test_aligns_full_passage_when_chain_starts_in_earlier_repeat():
    passage = list(range(55))
    source = [*passage[:20], *range(100, 130), *passage]
    actual = chaining.align(passage, source, [(3, 3), (25, 75), (40, 90)], 50, 0.8)
    assert list(actual) == [(0, 55, 50, 105, 1.0)]


def test_documents_share_no_fifty_word_ngram_after_dedup(spark):
    rng = random.Random(0)
    texts = []
    for group_id in range(40):
        phrases = [
            generate_text(rng.randint(1, 30), 10 * group_id + n)
            for n in range(2 + group_id % 5)
        ]
        texts += (
            " ".join(rng.choices(phrases, k=rng.randint(2, 9))) for _ in range(30)
        )
    removed_positions = defaultdict(set)
    for row in find_repeated_passages(
        documents(spark, list(enumerate(texts)))
    ).collect():
        assert row["end"] - row["start"] >= 50 and row["identity"] >= 0.8
        removed_positions[row["doc_id"]].update(range(row["start"], row["end"]))

    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - 49):
            if removed_positions[doc_id].isdisjoint(range(start, start + 50)):
                doc_ids_by_ngram[tuple(words[start : start + 50])].add(doc_id)
    assert {
        frozenset(ids) for ids in doc_ids_by_ngram.values() if len(ids) > 1
    } == set()


def test_batch_word_hashes_match_per_text_hashes():
    rng = random.Random(0)
    alphabet = "aBÄ \t\n\v\f\r\x00\x1c\x85\xa0😀"
    texts = ["".join(rng.choices(alphabet, k=n % 20)).encode() for n in range(2000)]
    batch_hashes = chaining.batch_word_hashes(pa.array([b"not these", *texts])[1:])
    assert list(map(list, batch_hashes)) == [
        list(chaining.word_hashes(text)) for text in texts
    ]


def test_copy_is_compared_only_with_sources_sharing_rare_words(spark):
    # Synthetic texts that end in the same boilerplate line, each with one later copy.
    rows = []
    for n in range(200):
        text = f"{generate_text(68, n)} {generate_text(12, 999)}".encode()
        words = chaining.word_hashes(text).astype(np.uint32).tobytes()
        rows += [(n, n, 0, words, None), (1000 + n, 1000 + n, 0, words, b"\xff" * 10)]
    schema = "id long, doc_id long, start long, words binary, is_open binary"
    assignments = families.assign_comparison_tiles(
        spark.createDataFrame(rows, schema), extension.PassageCriteria(50, 0.8)
    )
    tiles = defaultdict(list)
    for row in assignments.collect():
        tiles[row["family"], row["tile"]].append(row["doc_id"])
    assert sorted(map(sorted, tiles.values())) == [[n, 1000 + n] for n in range(200)]


def test_splitting_candidate_group_into_tiles_misses_no_source(spark, monkeypatch):
    monkeypatch.setattr(families, "_COPY_TILE_BYTES", 600)
    monkeypatch.setattr(families, "_SOURCE_TILE_BYTES", 900)
    # Synthetic copies of one text, with every fifth word replaced by a copy-specific token.
    words = generate_text(64, 1).split()
    rows = [
        (
            n,
            " ".join(
                f"own{n}" if position % 5 == 4 else word
                for position, word in enumerate(words)
            ),
        )
        for n in range(12)
    ]
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (n, 0, 0, 64, 0, 64, 52 / 64) for n in range(1, 12)
    ]


def test_skips_alignment_for_repeated_word_runs_that_cannot_qualify(monkeypatch):
    monkeypatch.setattr(extension, "_extend", lambda *_: pytest.fail("aligned in vain"))
    copy, source = (
        extension.run_length_encode(np.repeat(words, 24))
        for words in ([1, 2, 3], [1, 4, 3])
    )
    criteria = extension.PassageCriteria(50, 0.8)
    assert not list(
        extension.find_passages_between(copy, source, np.ones(72, bool), criteria)
    )


@pytest.mark.parametrize("seed", range(100))
def test_pruned_search_covers_same_words_as_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    criteria = extension.PassageCriteria(20, 0.8)
    copy, source = (
        np.repeat(rng.integers(n, n + 4, 9), rng.integers(1, 16, 9)) for n in (0, 1)
    )
    is_uncovered = rng.random(len(copy)) < rng.choice([0.1, 1])
    expected = is_uncovered.copy()
    left = copy.tolist()
    right = source.tolist()
    for i, j in product(range(len(left) - 19), range(len(right) - 3)):
        if left[i : i + 4] == right[j : j + 4] and not (
            i and j and left[i - 1] == right[j - 1]
        ):
            end = extension._extend(left, right, i, j, criteria.edit_cost, set()).end
            expected[i:end] &= end - i < 20
    runs = extension.run_length_encode(copy), extension.run_length_encode(source)
    list(extension.find_passages_between(*runs, is_uncovered, criteria))
    assert is_uncovered.tolist() == expected.tolist()


@pytest.mark.parametrize("step", [1, -1])
def test_skips_realigning_near_duplicate_with_unreachable_edge(monkeypatch, step):
    monkeypatch.setattr(extension, "_extend", lambda *_: pytest.fail("aligned in vain"))
    # A synthetic near-duplicate whose outermost four matches cannot offset two adjacent edits.
    source, copy = np.arange(300), np.arange(300)
    copy[[100, 200, 294, 295]] = [7, 8, 20, 30]
    runs = extension.run_length_encode(copy[::step]), extension.run_length_encode(
        source[::step]
    )
    is_uncovered = (source >= 294)[::step].copy()
    assert not list(
        extension.find_passages_between(
            *runs, is_uncovered, extension.PassageCriteria(50, 0.8)
        )
    )


@pytest.mark.parametrize("identity", [0.5, 0.7, 0.8, 0.9, 1.0])
def test_edge_and_dead_end_pruning_preserves_results(monkeypatch, identity):
    rng = np.random.default_rng(0)
    criteria = extension.PassageCriteria(20, identity)
    cases = []
    for _ in range(150):
        # Synthetic texts, some with repeated-word runs, and copies with random edits of every type.
        lengths = np.where(rng.random(50) < 0.05, rng.integers(1, 30, 50), 1)
        source = np.repeat(rng.integers(0, rng.choice([6, 500]), 50), lengths)
        copy = np.repeat(source, rng.choice(3, len(source), p=[0.03, 0.94, 0.03]))
        copy = np.where(
            rng.random(len(copy)) < rng.random() / 5, rng.permutation(copy), copy
        )
        is_uncovered = np.ones(len(copy), bool)
        is_uncovered[rng.integers(15) : len(copy) - rng.integers(15)] = False
        cases.append(
            (
                extension.run_length_encode(copy),
                extension.run_length_encode(source),
                is_uncovered,
            )
        )

    def find_all_passages() -> list[list[chaining.Passage]]:
        return [
            list(extension.find_passages_between(a, b, mask.copy(), criteria))
            for a, b, mask in cases
        ]

    actual = find_all_passages()
    monkeypatch.setattr(extension, "_can_reach_open", lambda *_: True)
    monkeypatch.setattr(extension, "_is_dead_end", lambda *_: False)
    assert actual == find_all_passages()
    assert any(actual) and not all(actual)


def test_word_codes_map_one_to_one_to_lowercased_words():
    # Synthetic texts: random characters, and words of each length that differ in a single byte.
    rng = random.Random(0)
    alphabet = "aAzZ@[`{Ää \t\n\v\f\r\x00\x08\x0e\x1c\x85\xa0😀"
    texts = ["".join(rng.choices(alphabet, k=n % 30)).encode() for n in range(2000)]
    for size, char in product(range(40), [b"y", b"Y", b"\x00"]):
        texts.append(
            b" ".join(b"x" * n + char + b"x" * (size - n) for n in range(size + 1))
        )
    codes = chaining.word_codes(pa.array([b"not these", *texts])[1:])
    pairs = {
        pair
        for text, row in zip(texts, codes, strict=True)
        for pair in zip(
            text.lower().split(), row.astype(np.uint32).tolist(), strict=True
        )
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({code for _, code in pairs})
    )


def test_buckets_short_words_without_per_word_hash_calls(monkeypatch):
    monkeypatch.setattr(
        chaining.xxhash, "xxh3_64_intdigest", lambda _: pytest.fail("hashed")
    )
    batch = pa.record_batch(
        {"doc_id": [1], "text": [b"one two three four five sixteen-bytes-16"]}
    )
    (bucket,) = edited_passages._bucket_kmers(4, 1, [batch])
    assert kmer_buckets.unpack(bucket, edited_passages._ENTRY_DTYPE)[
        "position"
    ].tolist() == [0, 1, 2]


@given(st.lists(st.sampled_from([0, 1, 5, -1, 1 << 62, 1 << 62 | 5, -1 << 63])))
def test_groups_kmers_by_full_64_bit_value(values):
    order, sizes = kmer_buckets._group_kmers(np.array(values, np.int64))
    groups = [sorted(group.tolist()) for group in np.split(order, sizes.cumsum())[:-1]]
    expected = [
        [n for n, other in enumerate(values) if other == value] for value in set(values)
    ]
    assert sorted(groups) == sorted(expected)


def test_returns_exactly_the_seeds_shared_across_documents(spark):
    # Synthetic texts: one line shared by all, one by two distant texts, one repeated within a text.
    rows = [
        (
            n,
            f"{generate_text(30, 999)} {generate_text(30, 500 + n % 20)} {generate_text(30, n)} {generate_text(30, n)}".encode(),
        )
        for n in range(40)
    ]
    postings_by_seed = defaultdict(list)
    for doc_id, text in rows:
        for seed, position in zip(
            *chaining.minimizers(chaining.word_hashes(text), 8, 12)
        ):
            postings_by_seed[seed].append((doc_id, seed, position))
    expected = [
        row
        for postings in postings_by_seed.values()
        if postings[0][0] < postings[-1][0]
        for row in postings
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text binary")
    seeds = passage_dedup._find_shared_seeds(
        texts, sum(len(text) for _, text in rows), 8, 12
    )
    assert sorted(map(tuple, seeds.collect())) == sorted(expected)


def test_skips_alignment_for_unrelated_surrounding_words(monkeypatch):
    monkeypatch.setattr(
        chaining, "SequenceMatcher", lambda *_, **__: pytest.fail("aligned")
    )
    passage = list(range(60))
    context = list(range(100, 170))
    copy = context + passage + context
    source = context[::-1] + passage + context[::-1]
    actual = chaining.align(copy, source, [(75, 75), (120, 120)], 50, 0.8)
    assert list(actual) == [(70, 130, 70, 130, 1.0)]


@pytest.mark.parametrize("identity", [0.5, 0.7, 0.8, 0.9, 1.0])
def test_skipping_unrelated_words_preserves_results(monkeypatch, identity):
    rng, cases = random.Random(0), []
    for _ in range(1000):
        # Synthetic texts with small vocabularies produce chance matches around the shared words.
        vocabulary = range(rng.choice([2, 4, 9, 300]))
        a, b, c, d, shared = (
            rng.choices(vocabulary, k=rng.randrange(1, 25)) for _ in range(5)
        )
        cases.append((a + shared + b, c + shared + d, [(len(a), len(c))], 12, identity))
    actual = [list(chaining.align(*case)) for case in cases]
    monkeypatch.setattr(
        chaining, "_corners", lambda a, b, c, _: [(0, 0), *c, (len(a), len(b))]
    )
    assert actual == [list(chaining.align(*case)) for case in cases]


def test_empty_corpus(spark):
    empty_corpus = documents(spark, [])
    assert remove_passages(empty_corpus, find_repeated_passages(empty_corpus)).isEmpty()

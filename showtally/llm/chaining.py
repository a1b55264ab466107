"""Seeding, collinear chaining and alignment of two sequences of words."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showtally.llm.batches import lengths_to_offsets

Anchor = tuple[int, int]

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# X-drop cutoff: end a passage once its score drops by more than the cost of this many edits.
MAX_EDITS_IN_A_ROW = 12


class Passage(NamedTuple):
    """Aligned spans of a copy and its source, as end-exclusive word offsets."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word after ASCII lowercasing."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)


def batch_word_hashes(texts: pa.BinaryArray) -> list[np.ndarray]:
    """Compute :func:`word_hashes` for each text, hashing each distinct word only once."""
    tokenized = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = tokenized.flatten().view(pa.binary())
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, vocabulary)), np.uint64)
    offsets = lengths_to_offsets(is_word)[tokenized.offsets.to_numpy()]
    return np.split(hashes[words.indices.to_numpy()[is_word]], offsets[1:-1])


def word_codes(texts: pa.BinaryArray) -> list[np.ndarray]:
    """Return 64-bit fingerprints of each text's ASCII-lowercased words, for equality checks.

    Much cheaper than :func:`word_hashes`, whose ordering determines seed selection: a word of up to
    16 bytes is read in place as one or two integers, which are then mixed with its length.
    """
    joined = b" ".join([b"", *texts.to_pylist(), b" " * 7])
    data = np.frombuffer(joined, np.uint8)
    data = data + (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))
    is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    codes = _mix_bits(uint64_view[starts] & _FIRST_BYTES.take(sizes, mode="clip"))
    codes += sizes.view(np.uint64)
    long_idx = np.flatnonzero(sizes > 8)
    codes[long_idx] = (
        _mix_bits(codes[long_idx]) + uint64_view[starts[long_idx] + sizes[long_idx] - 8]
    )
    oversized_idx = long_idx[sizes[long_idx] > 16]
    codes[oversized_idx] = [
        xxhash.xxh3_64_intdigest(joined[start : start + size].lower())
        for start, size in zip(
            starts[oversized_idx].tolist(), sizes[oversized_idx].tolist()
        )
    ]
    offsets = starts.searchsorted(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    )
    codes = _mix_bits(codes)
    return [codes[start:end] for start, end in pairwise(offsets.tolist())]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value in place. The mapping is bijective, so it adds no collisions."""
    values ^= values >> 31
    values *= _ODD_MULTIPLIER
    values ^= values >> 32
    return values


def kmer_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Return a 64-bit hash of each k-mer (k consecutive words)."""
    if len(words) < k:
        return np.empty(0, np.int64)
    return np.correlate(words, np.full(k, _ODD_MULTIPLIER).cumprod()).view(np.int64)


def iter_kmers(words: list, k: int) -> Iterator[tuple]:
    """Iterate over all k-mers as tuples of words."""
    return zip(*[words[offset:] for offset in range(k)])


def compute_edit_cost(min_identity: float) -> float:
    """Return the cost of one edit in matches, rounded so that exactly ``min_identity`` passes."""
    return round(min_identity / max(1 - min_identity, 1e-12), 9)


def minimizers(words: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of the smallest k-mer in each sliding ``window`` of k-mers.

    Two texts that share k + window - 1 consecutive words are guaranteed to share a seed, and a
    text's seeds are at most ``window`` words apart.
    """
    if len(words) < k + window - 1:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    kmers = kmer_hashes(words, k)
    n_windows = len(kmers) - window + 1
    windows = np.ndarray(
        (n_windows, window), np.int64, kmers, strides=kmers.strides * 2
    )
    is_minimizer = np.zeros(len(kmers), bool)
    is_minimizer[windows.argmin(axis=1) + np.arange(n_windows)] = True
    positions = is_minimizer.nonzero()[0].astype(np.int32)
    seeds = kmers[positions]
    if (is_boundary := seeds[1:] != seeds[:-1]).all():
        return seeds, positions
    # All k-mers tie in a run of one repeated word, so keep only the first and last per window.
    is_boundary |= np.diff(positions // window) != 0
    keep_mask = np.append(True, is_boundary) | np.append(is_boundary, True)
    return seeds[keep_mask], positions[keep_mask]


def all_kmers(
    words: np.ndarray, k: int, spans: list[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each k-mer in the spans, deduplicated per k-word block."""
    span_kmers = [(start, *minimizers(words[start:end], k, 1)) for start, end in spans]
    kmers = np.concatenate([hashes for _, hashes, _ in span_kmers])
    positions = np.concatenate([start + offsets for start, _, offsets in span_kmers])
    _, unique_idx = np.unique(kmers ^ (positions // k), return_index=True)
    return kmers[unique_idx], positions[unique_idx]


def unexplained_stretches(
    anchored: np.ndarray, passages: list[list[int]], k: int, window: int, min_words: int
) -> Iterator[list[int]]:
    """Yield spans of at least ``min_words`` outside the passages with an anchor in every window."""
    covered = merged(passages)
    for run_start, run_end in merged(
        (position, position + window) for position in anchored.tolist()
    ):
        start = max(run_start - window + 1, 0)
        end = run_end - 1 + k
        nearby = covered[
            max(bisect_left(covered, [start]) - 1, 0) : bisect_left(covered, [end])
        ]
        for passage_start, passage_end in [*nearby, (end, end)]:
            if passage_start - start >= min_words:
                yield [start, passage_start]
            start = max(start, passage_end)


def merged(ranges: Iterable[Sequence[int]]) -> list[list[int]]:
    """Sort half-open ranges and merge those that overlap or are adjacent."""
    merged_ranges = []
    for start, end in sorted(ranges):
        if not merged_ranges or start > merged_ranges[-1][1]:
            merged_ranges.append([start, end])
        elif end > merged_ranges[-1][1]:
            merged_ranges[-1][1] = end
    return merged_ranges


def chain_scores(
    anchors: list[Anchor], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and its predecessor (-1 if none).

    A chain is strictly increasing in both texts. It scores 1 per anchor, minus ``gap_cost`` per
    word advanced in either text. The penalty separates into one term for each of the two anchors,
    so the best predecessor is a prefix maximum, stored in a Fenwick tree over source positions.
    Anchors must be sorted by position, then by descending source position.
    """
    source_positions = sorted({source for _, source in anchors})
    sentinel = (-np.inf, -1)
    tree = [sentinel] * (len(source_positions) + 1)
    scores, predecessors = [], []
    for index, (position, source) in enumerate(anchors):
        rank = bisect_left(source_positions, source)
        best, tree_idx = sentinel, rank
        while tree_idx:
            best = max(best, tree[tree_idx])
            tree_idx &= tree_idx - 1
        penalty = gap_cost * (position + source)
        base_score, predecessor = (
            (best[0] - penalty, best[1]) if best[0] > penalty else (0.0, -1)
        )
        scores.append(base_score + 1)
        predecessors.append(predecessor)
        entry = (scores[-1] + penalty, index)
        tree_idx = rank + 1
        while tree_idx < len(tree):
            tree[tree_idx] = max(tree[tree_idx], entry)
            tree_idx += tree_idx & -tree_idx
    return scores, predecessors


def find_chains(anchors: list[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Partition anchors into collinear chains, best first, with no gap over ``max_gap`` words."""
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    if anchors and all(
        0 < x - a == y - b < max_gap for (a, b), (x, y) in pairwise(anchors)
    ):
        yield anchors
        return
    scores, predecessors = chain_scores(anchors, 1 / (2 * max_gap))
    is_unassigned = [True] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and is_unassigned[index]:
            position, source = anchors[index]
            if chain and max(chain[-1][0] - position, chain[-1][1] - source) > max_gap:
                break
            chain.append((position, source))
            is_unassigned[index] = False
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    copy: list, source: list, chain: list[Anchor], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Align the texts between a chain's anchors and yield passages of at least ``min_words``.

    Identity is matches / (matches + edits). The edit cost ensures that any span with a positive
    score meets ``min_identity``. Anchors only guide the search; all words are compared.
    """
    edit_cost = compute_edit_cost(min_identity)
    if not _can_contain_passage(copy, set(source), min_words, edit_cost):
        return
    boundaries = _corners(copy, source, chain, min(math.ceil(edit_cost), min_words))
    blocks = [
        (start + offset, source_start + source_offset, size)
        for (start, source_start), (end, source_end) in pairwise(boundaries)
        for offset, source_offset, size in _find_matching_blocks(
            copy[start:end], source[source_start:source_end]
        )
        if size
    ]
    first = 0
    while first < len(blocks):
        last, edits = _find_best_span(blocks, first, edit_cost)
        span_blocks, first = blocks[first : last + 1], last + 1
        passage = _extend_blocks(copy, source, span_blocks, edits)
        if passage.end - passage.start >= min_words:
            yield passage
        elif len(span_blocks) > 1:
            exact_matches = (
                _extend_blocks(copy, source, [block], 0) for block in span_blocks
            )
            yield from (
                match for match in exact_matches if match.end - match.start >= min_words
            )


def _corners(copy: list, source: list, chain: list[Anchor], k: int) -> list[Anchor]:
    """Return the chain with the start and end bounds of the alignment region added.

    It takes k matching words to offset an edit. If the texts share no k-mer beyond the exact match
    at one end of the chain, no passage can extend further on that side.
    """

    def have_disjoint_kmers(left: list, right: list) -> bool:
        return set(iter_kmers(left, k)).isdisjoint(iter_kmers(right, k))

    first, last = (0, 0), (len(copy), len(source))
    if chain and k > 0:
        i, j = chain[0]
        size = _common_prefix_length(copy[:i][::-1], source[:j][::-1])
        i, j = i - size, j - size
        if min(i, j) >= k and have_disjoint_kmers(
            copy[: i + k - 1], source[: j + k - 1]
        ):
            first = i, j
        i, j = chain[-1]
        size = _common_prefix_length(copy[i:], source[j:])
        i, j = i + size, j + size
        if min(i, j) >= k and have_disjoint_kmers(
            copy[i - k + 1 :], source[j - k + 1 :]
        ):
            last = i, j
    return [first, *chain, last]


def _can_contain_passage(
    copy: list, source_words: set, min_words: int, edit_cost: float
) -> bool:
    """Check whether a passage is possible, counting any word present in the source as a match."""
    length = edits = 0
    for word in copy:
        length += 1
        if word not in source_words:
            edits += 1
            if length - edits < edit_cost * edits:
                length = edits = 0
        elif length >= min_words:
            return True
    return False


def _extend_blocks(
    copy: list, source: list, blocks: list[tuple[int, int, int]], edits: int
) -> Passage:
    """Extend the blocks over adjacent matching words, in case the chain anchored on a repeat."""
    (start, source_start, _), (last_start, source_last_start, size) = (
        blocks[0],
        blocks[-1],
    )
    end = last_start + size
    source_end = source_last_start + size
    matches = sum(size for _, _, size in blocks)
    while start and source_start and copy[start - 1] == source[source_start - 1]:
        start = start - 1
        source_start = source_start - 1
        matches = matches + 1
    while (
        end < len(copy) and source_end < len(source) and copy[end] == source[source_end]
    ):
        end = end + 1
        source_end = source_end + 1
        matches = matches + 1
    return Passage(start, end, source_start, source_end, matches / (matches + edits))


def _find_matching_blocks(left: list, right: list) -> list[tuple[int, int, int]]:
    """Return ordered (left offset, right offset, size) blocks, matching prefix and suffix first."""
    if left == right:
        return [(0, 0, len(left))]
    n_prefix = _common_prefix_length(left, right)
    n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
    trimmed = (
        left[n_prefix : len(left) - n_suffix],
        right[n_prefix : len(right) - n_suffix],
    )
    middle = []
    if not set(trimmed[0]).isdisjoint(trimmed[1]):
        blocks = SequenceMatcher(None, *trimmed, autojunk=False).get_matching_blocks()
        middle = [(n_prefix + i, n_prefix + j, size) for i, j, size in blocks]
    return [
        (0, 0, n_prefix),
        *middle,
        (len(left) - n_suffix, len(right) - n_suffix, n_suffix),
    ]


def _common_prefix_length(left: list, right: list) -> int:
    if left == right:
        return len(left)
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _find_best_span(
    blocks: list[tuple[int, int, int]], first: int, edit_cost: float
) -> tuple[int, int]:
    """Return the last block index and edit count of the best-scoring span starting at ``first``."""
    matches, edits = blocks[first][2], 0
    best_score, best = matches, (first, 0)
    for index in range(first + 1, len(blocks)):
        start, source_start, size = blocks[index - 1]
        next_start, next_source, next_size = blocks[index]
        edits += max(next_start - start, next_source - source_start) - size
        if matches - edit_cost * edits < max(
            0, best_score - edit_cost * MAX_EDITS_IN_A_ROW
        ):
            break
        matches += next_size
        if (score := matches - edit_cost * edits) >= best_score:
            best_score, best = score, (index, edits)
    return best

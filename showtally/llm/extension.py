"""Candidate span filtering and seed-and-extend alignment for near-duplicate passages.

A match scores 1, and the edit cost is set so that a score of 0 corresponds to the minimum identity.
A passage is an alignment in which no prefix or suffix scores below 0. It therefore begins and ends
with enough matching words to offset one edit, so it always contains seed k-mers of that length.

A word is unmatched if no passage found so far covers it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from showtally.llm.batches import lengths_to_offsets
from showtally.llm.chaining import (
    MAX_EDITS_IN_A_ROW,
    Passage,
    compute_edit_cost,
    iter_kmers,
)

# (word, start, end) for consecutive occurrences of the same word.
Run = tuple[int, int, int]

# Tolerance that prevents floating-point error from rejecting a valid passage.
_ROUNDING = 1e-3


@dataclass(frozen=True)
class PassageCriteria:
    """Passage thresholds and the search parameters derived from them."""

    min_words: int
    min_identity: float

    @property
    def edit_cost(self) -> float:
        """The number of matches needed to offset one edit."""
        return compute_edit_cost(self.min_identity)

    @property
    def k(self) -> int:
        """The seed length: every passage begins and ends with this many matching words."""
        return min(max(math.ceil(self.edit_cost), 1), self.min_words)

    @property
    def min_source_words(self) -> int:
        """The minimum source length of a passage, reached when all edits are insertions."""
        return max(math.ceil(round(self.min_words * self.min_identity, 9)), self.k)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def run_length_encode(words: np.ndarray, start: int = 0) -> list[Run]:
    """Run-length encode ``words``, offsetting positions by ``start``."""
    boundaries = run_boundaries(words)
    positions = (boundaries + start).tolist()
    return list(zip(words[boundaries[:-1]].tolist(), positions, positions[1:]))


def find_candidate_spans(
    positions: np.ndarray, criteria: PassageCriteria, lengths: np.ndarray | int = 1
) -> np.ndarray:
    """Return (start, end) spans that cover every possible passage or source.

    The ascending ``positions`` of repeated k-mers give an upper bound on the score: at best, all
    words inside them match and the gaps contain one edit every k words. ``lengths`` is the number
    of consecutive k-mers starting at each position.
    """
    if not len(positions):
        return np.empty((0, 2), np.int64)
    k, cost = criteria.k, criteria.edit_cost
    kmer_ends = positions + (lengths + k - 1)
    breaks = np.flatnonzero(positions[1:] > kmer_ends[:-1])
    starts = np.concatenate([positions[:1], positions[breaks + 1]])
    ends = np.concatenate([kmer_ends[breaks], kmer_ends[-1:]])
    sizes = ends - starts
    gaps = starts[1:] - ends[:-1]
    gap_penalties = (gaps + 2 * k - 2) // k * (1 + cost) - gaps
    # No passage can span a gap whose penalty exceeds the maximum score drop (X-drop).
    gap_penalties[gap_penalties > cost * MAX_EDITS_IN_A_ROW + _ROUNDING] = (
        sizes.sum() + 1
    )
    start_scores = np.concatenate([[0], np.cumsum(sizes[:-1] - gap_penalties)])
    end_scores = start_scores + sizes
    # Also split at gaps where the cumulative score reaches a new minimum or never recovers.
    is_new_min = start_scores[1:] < np.minimum.accumulate(start_scores)[:-1] - _ROUNDING
    never_recovers = (
        end_scores[:-1] > np.maximum.accumulate(end_scores[::-1])[::-1][1:] + _ROUNDING
    )
    is_boundary = np.concatenate([[True], is_new_min | never_recovers, [True]])
    spans = np.column_stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])
    return spans[spans[:, 1] - spans[:, 0] >= criteria.min_source_words]


def can_contain_duplicate(
    spans: np.ndarray, is_unmatched: np.ndarray, criteria: PassageCriteria
) -> np.ndarray:
    """Return a mask of (start, end) spans that reach ``min_words`` and have an unmatched word."""
    (starts, ends), n_unmatched = spans.T, lengths_to_offsets(is_unmatched)
    return (ends - starts >= criteria.min_words) & (
        n_unmatched[ends] > n_unmatched[starts]
    )


def find_passages_between(
    copy: list[Run],
    source: list[Run],
    is_unmatched: np.ndarray,
    criteria: PassageCriteria,
) -> Iterator[Passage]:
    """Yield passages that together cover every unmatched word of ``copy`` that is in any passage.

    Covered words are cleared in ``is_unmatched`` in place. A heavily repeated word has many possible
    alignments, so each side is first pruned to the segments that the other side's words can match.
    """
    for copy_segment in _split_runs(
        copy, source, criteria.min_words, criteria.edit_cost
    ):
        if not is_unmatched[copy_segment[0][1] : copy_segment[-1][2]].any():
            continue
        for source_segment in _split_runs(
            source, copy_segment, criteria.min_source_words, criteria.edit_cost
        ):
            for subsegment in _split_runs(
                copy_segment, source_segment, criteria.min_words, criteria.edit_cost
            ):
                offset = subsegment[0][1]
                source_offset = source_segment[0][1]
                if not (mask := is_unmatched[offset : subsegment[-1][2]]).any():
                    continue
                for passage in _extend_seeds(
                    _words(subsegment), _words(source_segment), mask, criteria
                ):
                    mask[passage.start : passage.end] = False
                    yield Passage(
                        offset + passage.start,
                        offset + passage.end,
                        source_offset + passage.source_start,
                        source_offset + passage.source_end,
                        passage.identity,
                    )


def _split_runs(
    runs: list[Run], other_runs: list[Run], min_words: int, cost: float
) -> Iterator[list[Run]]:
    """Split ``runs`` at gaps no alignment can span. Each word not in ``other_runs`` is an edit."""
    other_words = {run[0] for run in other_runs}
    max_drop = cost * MAX_EDITS_IN_A_ROW
    first, last, score = None, 0, 0
    for index, (word, start, end) in enumerate(runs):
        if word in other_words:
            if first is None:
                first, score = index, 0
            last, score = index, score + end - start
        elif first is not None:
            score = min(score, max_drop) - cost * (end - start)
            if score < -_ROUNDING:
                if runs[last][2] - runs[first][1] >= min_words:
                    yield runs[first : last + 1]
                first = None
    if first is not None and runs[last][2] - runs[first][1] >= min_words:
        yield runs[first : last + 1]


def _words(runs: list[Run]) -> list[int]:
    words = []
    for word, start, end in runs:
        if end - start == 1:
            words.append(word)
        else:
            words += [word] * (end - start)
    return words


def _find_match_starts(
    copy: list[int], source: list[int], before: int, criteria: PassageCriteria
) -> Iterator[tuple[int, list[int]]]:
    """Yield (copy start, source starts) for exact matches of at least k words.

    Only copy positions less than ``before`` are considered.
    """
    k = criteria.k
    before = max(min(before, len(copy) - criteria.min_words + 1), 0)
    kmers = list(iter_kmers(copy[: before + k - 1], k))
    kmer_index = {}
    distinct_kmers = set(kmers)
    for pos, kmer in enumerate(iter_kmers(source, k)):
        if kmer in distinct_kmers:
            prev_word = source[pos - 1] if pos else None
            kmer_index.setdefault(kmer, {}).setdefault(prev_word, []).append(pos)
    for start, starts_by_prev_word in enumerate(map(kmer_index.get, kmers)):
        if starts_by_prev_word:
            for prev_word, source_starts in starts_by_prev_word.items():
                if not start or prev_word != copy[start - 1]:
                    yield start, source_starts


def _can_reach_open(
    copy: list[int], source: list[int], mask: bytes, criteria: PassageCriteria
) -> bool:
    """Return False only if no passage between the texts covers a word unmatched in ``mask``.

    Near-duplicates usually have unmatched words only at their edges. A passage would have to begin
    or end there, which can be checked from the edges inward without aligning the whole text.
    """
    first_matched = mask.find(0)
    last_matched = mask.rfind(0)
    if (
        first_matched < 0
        or 1 in mask[first_matched:last_matched]
        or criteria.edit_cost <= 0
    ):
        return True
    for step, n_unmatched in ((1, first_matched), (-1, len(copy) - 1 - last_matched)):
        if n_unmatched:
            pair = copy[::step], source[::step]
            for start, source_starts in _find_match_starts(
                *pair, n_unmatched, criteria
            ):
                if any(
                    _can_reach_min_length(*pair, start, pos, criteria)
                    for pos in source_starts
                ):
                    return True
    return False


def _can_reach_min_length(
    copy: list[int],
    source: list[int],
    start: int,
    source_start: int,
    criteria: PassageCriteria,
) -> bool:
    """Check whether an alignment from these starts reaches ``min_words`` without scoring below 0."""
    target_end = start + criteria.min_words
    cost = criteria.edit_cost
    match_len = _match_length(copy, source, start, source_start)
    # Negate scores so that the min-heap pops the highest-scoring path first.
    heap = [(-match_len, start + match_len, source_start + match_len, match_len)]
    best_neg_scores = {}
    while heap:
        neg_score, end, source_end, match_len = heappop(heap)
        max_edits = int((_ROUNDING - neg_score) / cost)
        if end + max_edits >= target_end:
            return True
        if match_len and _is_dead_end(copy, source, end, source_end, max_edits):
            continue
        neg_score += cost
        for i, j in (
            (end + 1, source_end + 1),
            (end + 1, source_end),
            (end, source_end + 1),
        ):
            if (
                neg_score < best_neg_scores.get((i, j), _ROUNDING)
                and i < len(copy)
                and j < len(source)
            ):
                best_neg_scores[i, j] = neg_score
                match_len = (
                    _match_length(copy, source, i, j) if copy[i] == source[j] else 0
                )
                heappush(
                    heap,
                    (neg_score - match_len, i + match_len, j + match_len, match_len),
                )
    return False


def _extend_seeds(
    copy: list[int],
    source: list[int],
    is_unmatched: np.ndarray,
    criteria: PassageCriteria,
) -> Iterator[Passage]:
    """Yield the best alignment from each seed if it is a passage that covers an unmatched word."""
    cost = criteria.edit_cost
    mask = bytearray(is_unmatched.tobytes())
    if not _can_reach_open(copy, source, mask, criteria):
        return
    visited, next_unmatched = set(), -1
    for start, source_starts in _find_match_starts(
        copy, source, mask.rfind(1) + 1, criteria
    ):
        for source_start in source_starts:
            if (next_unmatched := mask.find(1, max(start, next_unmatched))) < 0:
                return
            min_length = max(next_unmatched + 1 - start, criteria.min_words)
            if (
                len(source) - source_start
                < min_length * criteria.min_identity - _ROUNDING
            ):
                break
            if (start, source_start) in visited:
                continue
            alignment = _extend(copy, source, start, source_start, cost, visited)
            if alignment.end - start >= min_length:
                mask[start : alignment.end] = bytes(alignment.end - start)
                yield alignment


def _extend(
    copy: list[int],
    source: list[int],
    start: int,
    source_start: int,
    cost: float,
    visited: set,
) -> Passage:
    """Return the best alignment from a seed, adding the starts of its later matches to ``visited``.

    Each iteration allows one more edit and keeps the path with the most matches on each diagonal.
    """
    match_len = _match_length(copy, source, start, source_start)
    end = start + match_len
    source_end = source_start + match_len
    if cost > 0 and _is_dead_end(copy, source, end, source_end, MAX_EDITS_IN_A_ROW):
        return Passage(start, end, source_start, source_end, 1.0)
    best_path = (match_len, end, source_end, ())
    paths = [best_path]
    best_score = match_len
    best_edits = 0
    edits = 0
    n_words, n_source_words = len(copy), len(source)
    while paths:
        edits += 1
        min_matches = math.ceil(
            cost * edits + max(0, best_score - cost * MAX_EDITS_IN_A_ROW)
        )
        by_diagonal = {}
        for matches, end, source_end, traceback in paths:
            if matches < min_matches:
                continue
            for i, j in (
                (end + 1, source_end + 1),
                (end + 1, source_end),
                (end, source_end + 1),
            ):
                if i >= n_words or j >= n_source_words:
                    continue
                total, new_traceback = matches, traceback
                if copy[i] == source[j]:
                    match_len = _match_length(copy, source, i, j)
                    new_traceback = (i, j, traceback)
                    total = matches + match_len
                    i = i + match_len
                    j = j + match_len
                existing = by_diagonal.get(i - j)
                if (
                    existing is None
                    or total > existing[0]
                    or (total == existing[0] and i > existing[1])
                ):
                    by_diagonal[i - j] = (total, i, j, new_traceback)
        paths = list(by_diagonal.values())
        for path in paths:
            if (score := path[0] - cost * edits) >= best_score:
                best_path = path
                best_score = score
                best_edits = edits
    matches, end, source_end, traceback = best_path
    while traceback:
        i, j, traceback = traceback
        visited.add((i, j))
    return Passage(
        start, end, source_start, source_end, matches / (matches + best_edits)
    )


def _is_dead_end(
    copy: list[int], source: list[int], i: int, j: int, max_edits: int
) -> bool:
    """Return True if no word can match within ``max_edits`` edits of positions ``i`` and ``j``."""
    return set(copy[i : i + max_edits + 1]).isdisjoint(source[j : j + max_edits + 1])


def _match_length(copy: list[int], source: list[int], i: int, j: int) -> int:
    """Return the length of the longest common prefix of ``copy[i:]`` and ``source[j:]``."""
    length = 0
    step = 1
    max_length = min(len(copy) - i, len(source) - j)
    while step:
        stop = length + step
        if (
            stop <= max_length
            and copy[i + length : i + stop] == source[j + length : j + stop]
        ):
            length, step = stop, 2 * step
        else:
            step //= 2
    return length

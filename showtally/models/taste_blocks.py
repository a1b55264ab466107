"""Executor-side Arrow functions that process member and title blocks for taste clustering.

Weights and log likelihood ratios are shuffled as fixed-point integers in units of 10^-12
(``ticks``), so their sums are order-independent. Messages omit member IDs, since the sender and
receiver both sort members by block and then by ID.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TASTES_AT_ONCE = 4
MEMBERS = pa.schema(
    {
        "member_block": pa.int64(),
        "ids": pa.binary(),
        "n_titles": pa.binary(),
        "routes": pa.binary(),
        "weights": pa.binary(),
        "totals": pa.list_(pa.float64()),
        "fit": pa.float64(),
    }
)
TITLES = pa.schema(
    {"title_block": pa.int64(), "n_members": pa.binary(), "members": pa.binary()}
)
MESSAGES = pa.schema(
    {
        "member_block": pa.int64(),
        "title_block": pa.int64(),
        "first_taste": pa.int64(),
        "ticks": pa.binary(),
    }
)

# Pseudo-count of members that smooths each title's taste distribution toward the global one.
_PRIOR_MEMBERS = 3
_TICKS = 1e12


def member_block(members: pa.Table) -> pa.Table:
    """Pack a block of members into one row, initializing their weights from ``noise``."""
    members = members.sort_by("member_id").combine_chunks()
    title_block_ids = pc.list_flatten(members["title_blocks"]).to_numpy()
    routes = np.sort(
        title_block_ids << 32
        | pc.list_parent_indices(members["title_blocks"]).to_numpy()
    )
    block = {
        "member_block": members["member_block"][0].as_py(),
        "ids": _encode_integers(np.diff(members["member_id"].to_numpy(), prepend=0)),
        "n_titles": _encode_integers(members["n_titles"].to_numpy()),
        "routes": _encode_integers(np.diff(routes, prepend=0)),
    }
    return _normalize_weights(
        block, pc.list_flatten(members["noise"]).to_numpy().reshape(len(members), -1).T
    )


def title_block(entries: pa.Table) -> pa.Table:
    """Pack a block of titles into one row that holds each title's indices into the member weights."""
    encoded_members = entries["member_id"].combine_chunks().dictionary_encode()
    title_codes = (
        entries["item_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    member_ids = encoded_members.dictionary.to_numpy()
    member_codes = encoded_members.indices.to_numpy()
    member_block_ids, member_indices = np.empty((2, len(member_ids)), np.int64)
    member_block_ids[member_codes] = entries["member_block"].to_numpy()
    member_indices[np.lexsort((member_ids, member_block_ids))] = np.arange(
        len(member_ids)
    )
    packed_entries = np.sort(
        title_codes.astype(np.int64) << 32 | member_indices[member_codes]
    )
    block = {
        "title_block": entries["title_block"][0].as_py(),
        "n_members": _encode_integers(np.bincount(title_codes)),
        "members": _encode_integers(packed_entries & 0xFFFFFFFF),
    }
    return pa.Table.from_pylist([block], TITLES)


def send_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each member's weights once per title block that contains any of their titles."""
    for block in _iter_rows(batches):
        weights = _decode_integers(block["weights"]).reshape(len(block["totals"]), -1)
        for title_block_id, member_indices in _build_routing_table(block).items():
            messages = [
                {
                    "member_block": block["member_block"],
                    "title_block": title_block_id,
                    "first_taste": first_taste,
                    "ticks": _encode_integers(
                        weights[first_taste : first_taste + TASTES_AT_ONCE].take(
                            member_indices, axis=1
                        )
                    ),
                }
                for first_taste in range(0, len(weights), TASTES_AT_ONCE)
            ]
            yield pa.RecordBatch.from_pylist(messages, MESSAGES)


def compute_likelihoods(
    titles: pa.Table, messages: pa.Table, taste_shares: list[float]
) -> pa.Table:
    """Replace each taste weight with the log likelihood ratio of the member's titles in this block."""
    [block], messages = titles.to_pylist(), messages.sort_by("member_block")
    first_taste = messages["first_taste"][0].as_py()
    taste_shares = taste_shares[first_taste : first_taste + TASTES_AT_ONCE]
    payloads = [
        _decode_integers(ticks.as_py()).reshape(len(taste_shares), -1)
        for ticks in messages["ticks"]
    ]
    split_offsets = np.cumsum([payload.shape[1] for payload in payloads])[:-1]
    counts = _decode_integers(block["n_members"])
    member_indices = _decode_integers(block["members"])
    smoothed_counts = np.repeat(counts - 1.0 + _PRIOR_MEMBERS, counts)
    for taste, share in enumerate(taste_shares):
        entry_weights = np.concatenate(
            [payload[taste] for payload in payloads], dtype=float
        )[member_indices]
        leave_one_out_sums = (
            np.repeat(np.add.reduceat(entry_weights, counts.cumsum() - counts), counts)
            - entry_weights
        )
        lifts = (leave_one_out_sums / _TICKS / share + _PRIOR_MEMBERS) / smoothed_counts
        log_ratios = np.bincount(member_indices, np.rint(np.log(lifts) * _TICKS))
        for payload, block_log_ratios in zip(
            payloads, np.split(log_ratios, split_offsets)
        ):
            payload[taste] = block_log_ratios
    encoded_payloads = pa.array(map(_encode_integers, payloads), pa.binary())
    return messages.drop_columns("ticks").append_column("ticks", encoded_payloads)


def reweigh(members: pa.Table, messages: pa.Table) -> pa.Table:
    """Update a member block's weights from the log likelihood ratios of all title blocks."""
    [block] = members.to_pylist()
    routing_table = _build_routing_table(block)
    log_ratios = np.zeros((len(block["totals"]), len(_decode_integers(block["ids"]))))
    for message in _iter_rows(messages.to_batches()):
        member_indices = routing_table[message["title_block"]]
        block_log_ratios = _decode_integers(message["ticks"]).reshape(
            -1, len(member_indices)
        )
        for taste, ticks in enumerate(block_log_ratios, message["first_taste"]):
            log_ratios[taste][member_indices] += ticks
    return _normalize_weights(block, log_ratios / _TICKS)


def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``member_id`` with its highest-weight ``taste`` (1-based; ties go to the lowest)."""
    for block in _iter_rows(batches):
        member_ids = _decode_integers(block["ids"]).cumsum()
        # Round so that numerical noise does not decide the cluster of members with no signal.
        rounded_weights = (
            _decode_integers(block["weights"]).reshape(-1, len(member_ids)) + 500_000
        ) // 1_000_000
        yield pa.record_batch(
            {"member_id": member_ids, "taste": rounded_weights.argmax(axis=0) + 1}
        )


def _normalize_weights(block: dict, log_weights: np.ndarray) -> pa.Table:
    """Apply softmax to each member's log weights. ``fit`` sums their log-mean-exp over members."""
    max_log_weights = log_weights.max(axis=0)
    weights = np.exp(log_weights - max_log_weights)
    weight_sums = weights.sum(axis=0)
    ticks = np.rint(weights / weight_sums * _TICKS)
    updates = {
        "weights": _encode_integers(ticks),
        "totals": (ticks * _decode_integers(block["n_titles"])).sum(axis=1) / _TICKS,
        "fit": (max_log_weights + np.log(weight_sums / len(weights))).sum(),
    }
    return pa.Table.from_pylist([block | updates], MEMBERS)


def _build_routing_table(block: dict) -> dict[int, np.ndarray]:
    """Map each title block ID to the indices of the members who list any of its titles."""
    title_block_ids, member_indices = np.divmod(
        _decode_integers(block["routes"]).cumsum(), 1 << 32
    )
    title_block_ids, offsets = np.unique(title_block_ids, return_index=True)
    return dict(zip(title_block_ids.tolist(), np.split(member_indices, offsets[1:])))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _encode_integers(numbers: np.ndarray) -> bytes:
    """Compress integers with zstd, using ZigZag encoding and byte shuffling for a better ratio."""
    numbers = numbers.astype("<i8", copy=False).ravel()
    byte_planes = (numbers << 1 ^ numbers >> 63).view(np.uint8).reshape(-1, 8).T.ravel()
    return byte_planes.size.to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decode_integers(encoded: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(encoded[8:], int.from_bytes(encoded[:8]), "zstd"), np.uint8
    )
    numbers = np.stack(byte_planes.reshape(8, -1), axis=1).view("<u8").ravel()
    return (numbers >> 1 ^ -(numbers & 1)).view(np.int64)

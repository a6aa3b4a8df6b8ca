"""Executor-side Arrow functions that process a block of reviews or a shard of ratings.

Values are shuffled as packed arrays without keys. A block orders its ratings by shard, and each
shard stores the order used by every block. Ratings and the gradients used to check convergence are
float64. Values that only determine the next step are rounded to bfloat16.

In the schemas, ``slope`` is the gradient, ``heading`` the search direction, ``curvature`` the
diagonal of the negated Hessian, and ``bend`` its Hessian-vector product (HVP) with the direction.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors need its dependencies but not peerlake itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sign of each role's rating in the log-odds.
ROLE_SIGNS = {"peer": 1, "task": -1, "reviewer": -1}

BLOCK_SCHEMA = "block int, places binary, verdicts binary"
PACKED_SCHEMA = f"{BLOCK_SCHEMA}, shard int, keys array<string>, reviews array<bigint>, passes array<bigint>"
ROUTES_SCHEMA = "shard int, blocks binary, starts binary, slots binary"
SHARD_SCHEMA = f"{ROUTES_SCHEMA}, guess binary, keys array<string>, reviews array<bigint>, passes array<bigint>"
MESSAGE_SCHEMA = "block int, shard int, rating binary, heading binary"
PARTIALS_SCHEMA = (
    "shard int, block int, slope binary, curvature binary, bend binary, drift double"
)
FIT_SCHEMA = """
    shard int, rating binary, vectors binary, slope_slope double, gain double, resistance double,
    slope_bend double, bend_bend double, drift double"""


def pack(rows: pa.Table) -> pa.Table:
    """Pack a block's ``role:name`` keys into one row per shard, with its reviews in the first."""
    keys, shards, key_indices = [], [], []
    for role in ROLE_SIGNS:
        names = rows[role].combine_chunks().dictionary_encode()
        shard = np.empty(len(names.dictionary), "i4")
        shard[names.indices.to_numpy()] = rows[f"{role}_shard"].to_numpy()
        key_indices.append(names.indices.to_numpy() + sum(map(len, keys)))
        keys.append(
            pc.binary_join_element_wise(role, names.dictionary.cast(pa.string()), ":")
        )
        shards.append(shard)
    shards = np.concatenate(shards)
    order = np.argsort(shards, kind="stable")
    key_indices = np.argsort(order)[np.stack(key_indices)]
    verdicts = np.stack([rows["reviews"].to_numpy(), rows["passes"].to_numpy()])
    shards, starts = np.unique(shards[order], return_index=True)
    offsets = np.append(starts, len(order)).astype("i4")
    null_padding = [None] * (len(shards) - 1)
    reviews, passes = (
        _sum_by_index(key_indices, counts).astype("i8") for counts in verdicts
    )
    return pa.table(
        {
            "block": np.full(len(shards), rows["block"][0].as_py(), "i4"),
            "places": [key_indices.astype("i4").tobytes(), *null_padding],
            "verdicts": [verdicts.tobytes(), *null_padding],
            "shard": shards,
            "keys": pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(keys).take(order)
            ),
            "reviews": pa.ListArray.from_arrays(offsets, reviews),
            "passes": pa.ListArray.from_arrays(offsets, passes),
        }
    )


def route(key_lists: pa.Table) -> pa.Table:
    """Build a shard's routing table: distinct keys, their counts and each block's key slots."""
    key_lists = key_lists.sort_by("block")
    keys = pc.list_flatten(key_lists["keys"]).combine_chunks().dictionary_encode()
    slots = keys.indices.to_numpy()
    lengths = pc.list_value_length(key_lists["keys"]).to_numpy()
    reviews, passes = (
        np.bincount(slots, pc.list_flatten(key_lists[name]).to_numpy()).astype("i8")
        for name in ("reviews", "passes")
    )
    # Tasks have enough reviews for their pass rate to give a good initial estimate.
    is_task = pc.starts_with(keys.dictionary, "task:").to_numpy(zero_copy_only=False)
    initial_rating = is_task * np.log((reviews - passes + 1) / (passes + 1))
    offsets = [0, len(initial_rating)]
    return pa.table(
        {
            "shard": key_lists["shard"][:1],
            "blocks": [key_lists["block"].to_numpy().tobytes()],
            "starts": [np.cumsum(lengths, dtype="i8")[:-1].tobytes()],
            "slots": [slots.tobytes()],
            "guess": [initial_rating.tobytes()],
            "keys": pa.ListArray.from_arrays(offsets, keys.dictionary),
            "reviews": pa.ListArray.from_arrays(offsets, reviews),
            "passes": pa.ListArray.from_arrays(offsets, passes),
        }
    )


def scatter_ratings(shard: pa.Table, step_size: float, beta: float) -> pa.Table:
    """Apply a step to a shard and emit the ratings and search directions each block needs."""
    blocks = _decode_array(shard, "blocks", "i4")
    slots = _decode_array(shard, "slots", "i4")
    rating, direction = _apply_step(shard, step_size, beta)
    starts = _decode_array(shard, "starts", "i8")
    rating, direction = (
        _split_to_bytes(values[slots], starts)
        for values in (rating, _to_bfloat16(direction))
    )
    shard_ids = np.full(len(blocks), shard["shard"][0].as_py(), "i4")
    return pa.table(
        {"block": blocks, "shard": shard_ids, "rating": rating, "heading": direction}
    )


def differentiate(block: pa.Table, messages: pa.Table) -> pa.Table:
    """Compute a block's derivative contributions and max log-odds rate of change (``drift``)."""
    messages = messages.sort_by("shard")
    key_indices = (
        _decode_array(block, "places", "i4")
        .reshape(len(ROLE_SIGNS), -1)
        .astype(np.intp)
    )
    reviews, passes = _decode_array(block, "verdicts", "i8").reshape(2, -1)
    log_odds, log_odds_rate = (
        sum(
            sign * values[indices]
            for sign, indices in zip(ROLE_SIGNS.values(), key_indices)
        )
        for values in (
            _decode_array(messages, "rating", "f8"),
            _from_bfloat16(_decode_array(messages, "heading", "u2")),
        )
    )
    p_pass = 1 / (1 + np.exp(-log_odds))
    variance = reviews * p_pass * (1 - p_pass)
    starts = np.cumsum(pc.binary_length(messages["rating"]).to_numpy() // 8)[:-1]
    return pa.table(
        {
            "shard": messages["shard"],
            "block": messages["block"],
            "slope": _split_to_bytes(
                _sum_by_index(key_indices, passes - reviews * p_pass, signed=True),
                starts,
            ),
            "curvature": _split_to_bytes(
                _to_bfloat16(_sum_by_index(key_indices, variance)), starts
            ),
            "bend": _split_to_bytes(
                _to_bfloat16(
                    _sum_by_index(key_indices, log_odds_rate * variance, signed=True)
                ),
                starts,
            ),
            "drift": np.full(len(messages), np.abs(log_odds_rate).max()),
        }
    )


def gather_partials(
    shard: pa.Table, partials: pa.Table, step_size: float, beta: float
) -> pa.Table:
    """Apply a step to a shard and compute its partial sums for the next step's coefficients."""
    partials = partials.sort_by("block")
    slots = _decode_array(shard, "slots", "i4")
    rating, direction = _apply_step(shard, step_size, beta)
    gradient = np.bincount(slots, _decode_array(partials, "slope", "f8")) - rating
    hessian_diag = (
        np.bincount(slots, _from_bfloat16(_decode_array(partials, "curvature", "u2")))
        + 1
    )
    hvp = (
        np.bincount(slots, _from_bfloat16(_decode_array(partials, "bend", "u2")))
        + direction
    )
    vectors = _to_bfloat16(
        np.stack([direction, gradient / hessian_diag, hvp / hessian_diag])
    )
    return pa.table(
        {
            "shard": shard["shard"],
            "rating": [rating.tobytes()],
            "vectors": [vectors.tobytes()],
            "slope_slope": [np.sum(gradient * gradient)],
            "gain": [np.sum(direction * gradient)],
            "resistance": [np.sum(direction * hvp)],
            "slope_bend": [np.sum(gradient * hvp / hessian_diag)],
            "bend_bend": [np.sum(hvp * hvp / hessian_diag)],
            "drift": [partials["drift"].to_numpy().max()],
        }
    )


def unpack(shard: pa.Table) -> pa.Table:
    """Unpack a shard into one ``(key, reviews, passes, rating)`` row per rating."""
    columns = [pc.list_flatten(shard[name]) for name in ("keys", "reviews", "passes")]
    return pa.table(
        [*columns, _decode_array(shard, "rating", "f8")],
        ["key", "reviews", "passes", "rating"],
    )


def _apply_step(
    shard: pa.Table, step_size: float, beta: float
) -> tuple[np.ndarray, np.ndarray]:
    rating = _decode_array(shard, "rating", "f8")
    if "vectors" not in shard.column_names:
        return rating, np.zeros(len(rating))
    direction, gradient, hvp = _from_bfloat16(
        _decode_array(shard, "vectors", "u2")
    ).reshape(3, -1)
    return rating + step_size * direction, _from_bfloat16(
        _to_bfloat16(gradient - step_size * hvp + beta * direction)
    )


def _to_bfloat16(values: np.ndarray) -> np.ndarray:
    """Encode as bfloat16, which has the range of float32 and at most 0.4% relative error."""
    return ((values.astype("f4").view("u4") + 0x8000) >> 16).astype("u2")


def _from_bfloat16(encoded: np.ndarray) -> np.ndarray:
    return (encoded.astype("u4") << 16).view("f4").astype("f8")


def _sum_by_index(
    key_indices: np.ndarray, values: np.ndarray, signed: bool = False
) -> np.ndarray:
    size = key_indices.max() + 1
    return sum(
        (sign if signed else 1) * np.bincount(indices, values, size)
        for sign, indices in zip(ROLE_SIGNS.values(), key_indices)
    )


def _decode_array(rows: pa.Table, column: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), dtype)


def _split_to_bytes(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [chunk.tobytes() for chunk in np.split(values, starts)]

"""Self-join 64-bit fingerprints within a Hamming distance, using a binary trie.

Trie nodes are traversed in pairs. A pair gains an error whenever its nodes take different branches,
and a pair that exceeds its error budget is pruned along with its descendants.

The budget grows with depth. Split the bits into `max_distance + 1` blocks: for any two fingerprints
within the distance, some rotation of the blocks has no error in its first block, at most one in its
first two, and so on (Qin and Xiao, "Pigeonring", 2018). There is one trie per rotation, and none of
them has to pair different nodes near its root, where the trie is dense. No match is missed.

Spark expands the node pairs that cover many fingerprints, with one row per fingerprint and pair.
Once a pair is small enough, a single task traverses it to the leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
)

from changeloom.frames import union_all
from changeloom.llm.lookups import LookupTable
from changeloom.sources.folders import materialize

BITS = 64

# A node pair is keyed by its trie, the smaller of its two prefixes, and the XOR of the prefixes.
_NODE_PAIR_KEYS = ["trie", "node", "flips"]
# Number of trie levels that Spark descends per iteration.
_STRIDE = 4
_MAX_KEYS_PER_CHUNK = 1 << 13


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_pair_size: int = 2048
) -> DataFrame:
    """Return edges `a`, `b` connecting exactly the distinct `fingerprint`s within `max_distance`.

    Each task returns a spanning forest of its matches, so the edge count is linear rather than
    quadratic in the number of fingerprints. No node pair with more than `max_pair_size` keys is
    sent to a task.
    """
    if not 0 <= max_distance < BITS or max_pair_size < 2:
        raise ValueError(
            f"distance must be from 0 to {BITS - 1}, and task_keys at least 2"
        )
    rotations, budgets = _plan_rotations(max_distance)
    keys = array(
        *(_rotate_left(col("fingerprint"), rotation) for rotation in rotations)
    )
    keys_df = fingerprints.select(
        posexplode(keys).alias("trie", "key"), expr("0L AS flips")
    )
    # The error budget is zero down to this depth, so each node is paired only with itself.
    depth = int((budgets == 0).sum(axis=1).min())
    small_pairs = []
    while True:
        prefix = _key_prefix(depth)
        keys_df = keys_df.withColumn(
            "node", least(prefix, prefix.bitwiseXOR(col("flips")))
        )
        sizes = keys_df.groupBy(*_NODE_PAIR_KEYS).agg(
            count("*").alias("n"), _has_candidate_pair(depth)
        )
        large_pairs = LookupTable(
            sizes.filter(col("n") > max_pair_size).drop("n"), _NODE_PAIR_KEYS
        )
        joined = large_pairs.join_to(keys_df, "key")
        small_pairs.append(
            joined.filter("alive IS NULL")
            .groupBy(*_NODE_PAIR_KEYS)
            .agg(collect_list("key").alias("keys"), _has_candidate_pair(depth))
            .filter("alive")
            .select("trie", lit(depth).alias("depth"), "keys")
        )
        if large_pairs.rows.filter("alive").isEmpty():
            break
        levels = min(_STRIDE, BITS - depth)
        depth += levels
        keys_df = materialize(
            _expand_node_pairs(joined.filter("alive"), levels, depth, budgets)
        )

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, depth, pairs in _iter_chunks(batch):
                keys = pairs.flatten().to_numpy().view(np.uint64)
                edges = _traverse_node_pairs(
                    keys, pairs.value_lengths().to_numpy(), depth, budgets[trie]
                )
                edges = (edges >> rotations[trie]) | (
                    edges << (-rotations[trie] % BITS)
                )
                yield pa.record_batch(
                    _spanning_forest(edges.view(np.int64)), ["a", "b"]
                )

    return union_all(small_pairs).mapInArrow(find_partition_edges, "a long, b long")


def _plan_rotations(max_distance: int) -> tuple[list[int], np.ndarray]:
    """Return each trie's key rotation and its cumulative error budget at each bit."""
    blocks = np.arange(BITS) * (max_distance + 1) // BITS
    rotations = np.searchsorted(blocks, np.arange(max_distance + 1)).tolist()
    shifted = [
        np.roll(blocks - first, -rotation) for first, rotation in enumerate(rotations)
    ]
    return rotations, np.array(shifted) % (max_distance + 1)


def _rotate_left(bits: Column, rotation: int) -> Column:
    return shiftleft(bits, rotation).bitwiseOR(
        shiftrightunsigned(bits, -rotation % BITS)
    )


def _key_prefix(depth: int) -> Column:
    return col("key").bitwiseAND(lit(-1 << (BITS - depth)).cast("long"))


def _has_candidate_pair(depth: int) -> Column:
    """Check that a self-pair has at least two keys, or that two distinct nodes each have a key."""
    has_both_nodes = F.min(_key_prefix(depth)) != F.max(_key_prefix(depth))
    return (
        when(col("flips") == 0, count("*") > 1).otherwise(has_both_nodes).alias("alive")
    )


def _expand_node_pairs(
    keys_df: DataFrame, levels: int, depth: int, budgets: np.ndarray
) -> DataFrame:
    """Replicate each key to all of its node pairs, `levels` deeper, that are within the budget."""
    budget = array(*map(lit, budgets[:, depth - 1].tolist()))[col("trie")]
    branches = transform(
        sequence(lit(0).cast("long"), lit((1 << levels) - 1)),
        lambda xor_mask: col("flips").bitwiseOR(shiftleft(xor_mask, BITS - depth)),
    )
    within_budget = F.filter(branches, lambda flips: bit_count(flips) <= budget)
    return keys_df.select("trie", "key", explode(within_budget).alias("flips"))


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.ListArray]]:
    """Yield node pairs grouped by trie and depth, in chunks that bound traversal memory."""
    group_keys = np.column_stack([batch["trie"].to_numpy(), batch["depth"].to_numpy()])
    sizes = batch["keys"].value_lengths().to_numpy()
    for group_key in np.unique(group_keys, axis=0):
        pair_indices = np.flatnonzero((group_keys == group_key).all(axis=1))
        chunk_ids = sizes[pair_indices].cumsum() // _MAX_KEYS_PER_CHUNK
        for chunk in np.split(pair_indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
            yield *group_key.tolist(), batch["keys"].take(chunk)


def _traverse_node_pairs(
    keys: np.ndarray, sizes: np.ndarray, depth: int, budget: np.ndarray
) -> np.ndarray:
    """Traverse all node pairs at once from `depth` to the leaves, returning a 2 x N edge array.

    `keys` concatenates the keys of all pairs, with lengths given by `sizes`. The sorted keys form
    an implicit trie: a node is a range of keys, and its children are the subranges with a 0 bit and
    a 1 bit at its depth.
    """
    pair_ids = np.repeat(np.arange(len(sizes)), sizes)
    keys = keys[np.lexsort((keys, pair_ids))]
    end = sizes.cumsum()
    start = end - sizes
    prefixes = keys >> (BITS - depth)
    errors = np.bitwise_count(prefixes[start] ^ prefixes[end - 1])
    middle = start + np.bincount(
        pair_ids[prefixes == prefixes[start][pair_ids]], minlength=len(sizes)
    )
    pairs = np.stack([start, middle, np.where(errors, middle, start), end, errors])
    for level in range(depth, BITS):
        zeros = np.concatenate(
            [[0], np.cumsum(((keys >> (BITS - 1 - level)) & 1) == 0)]
        )
        a, a_end, b, b_end, errors = pairs
        a_mid = a + zeros[a_end] - zeros[a]
        b_mid = b + zeros[b_end] - zeros[b]
        children = [
            np.stack([a, a_mid, b, b_mid, errors]),
            np.stack([a_mid, a_end, b_mid, b_end, errors]),
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, a != b],
        ]
        a, a_end, b, b_end, errors = pairs = np.hstack(children)
        pairs = pairs[
            :, (a < a_end) & (b < b_end) & (b_end - a > 1) & (errors <= budget[level])
        ]
    return keys[pairs[[0, 2]]]


def _spanning_forest(edges: np.ndarray) -> list[np.ndarray]:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    (a, b), roots = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]

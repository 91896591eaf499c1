"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, from n-gram counts.

Each byte is decomposed into eight binary decisions, and each bit prefix has a context tree over the
preceding bytes. A node has a Krichevsky-Trofimov (KT) estimate from its counts. Its weighted
probability is the mean of that estimate and the product of its children's weighted probabilities,
which mixes all trees up to the full depth. None of this depends on the order of the n-grams, so the
model can be built from counts aggregated in parallel.

An *n-gram* is packed into an integer, with the oldest context byte least significant and the
predicted byte most significant. Its parent, whose context is one byte shorter, is ``ngram >> 8``.
A *node* packs a bit prefix with a leading 1 into the bits above a context. Each n-gram maps to
eight nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray
from barograph.llm.tasks import Columns, map_batches
from barograph.llm.texts import byte_windows, to_utf8_bytes

# This byte never occurs in UTF-8. It pads the initial context and is predicted as the end of text.
BOUNDARY = b"\xff"

_CONTEXTS_PER_BATCH = 256

# The arrays have one entry per node of an n-gram. The probability of its bit at that node is
# ``mixed`` plus ``rest`` times the prediction from longer contexts. ``weighted`` is the node's log
# probability; since n-grams share nodes, it is stored on the first n-gram and is 0 on the others.
_LEVEL_SCHEMA = (
    "key bigint, learned bigint, occurrences bigint, "
    "mixed array<double>, rest array<double>, weighted array<double>"
)


def byte_grams(texts: pa.Array, depth: int) -> RaggedArray:
    """Return one n-gram per byte of each ASCII-lowercased text, plus one for the end of text."""
    padded = to_utf8_bytes(
        pc.ascii_lower(texts), before=BOUNDARY * depth, after=BOUNDARY
    )
    is_complete = np.ones(len(padded.values), bool)
    is_complete[padded.offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = byte_windows(padded.values) & np.uint64(256 ** (depth + 1) - 1)
    return RaggedArray.of_lengths(
        ngrams[is_complete].view(np.int64), padded.lengths - depth
    )


def compute_ngram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Compute ``score``, the log10 probability of each n-gram's last byte given its context.

    ``counts`` must be materialized, with one row per n-gram: ``key``, the training count
    ``learned`` (0 for n-grams that are only scored) and ``occurrences``, which is passed through.

    Weights are computed bottom-up, level by level, and then mixed top-down. A context has at most
    256 n-grams and an n-gram at most 256 children, which bounds the rows per group or join key.
    """
    if not 0 <= depth <= 6:
        raise ValueError("The depth must be from 0 to 6 bytes")
    levels = [_build_level(counts.select("key", "learned", "occurrences"), depth)]
    for context_len in reversed(range(depth)):
        levels.append(_build_level(_aggregate_parents(levels[-1]), context_len))
    score = sum(F.log10(F.col("mixed")[bit]) for bit in range(8)).alias("score")
    return reduce(_mix_levels, reversed(levels)).select("key", "occurrences", score)


def _build_level(ngrams: DataFrame, context_len: int) -> DataFrame:
    """Compute one tree level's weights, sorting its n-grams so that retries are deterministic."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _CONTEXTS_PER_BATCH):
                chunk = batch["grams"].slice(start, _CONTEXTS_PER_BATCH).flatten()
                yield _compute_node_weights(
                    pa.RecordBatch.from_struct_array(chunk), context_len
                )

    by_context = ngrams.groupBy(F.col("key") % 256**context_len)
    contexts = by_context.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("grams")
    )
    return map_batches(contexts.select("grams"), compute_weights, _LEVEL_SCHEMA)


def _aggregate_parents(level: DataFrame) -> DataFrame:
    """Aggregate n-grams by parent, summing their per-node log probabilities into ``split``."""
    return level.groupBy(F.shiftright("key", 8).alias("key")).agg(
        F.sum("learned").alias("learned"),
        F.sum("occurrences").alias("occurrences"),
        _per_bit_array(lambda bit: F.sum(F.col("weighted")[bit])).alias("split"),
    )


def _mix_levels(above: DataFrame, level: DataFrame) -> DataFrame:
    """Combine a level's ``mixed`` and ``rest`` with those of all shorter contexts in ``above``."""
    parents = above.select("key", "mixed", "rest").toDF("parent", "so_far", "left")
    parent_prob = F.col("so_far")
    residual_weight = F.col("left")
    return level.join(parents, F.shiftright("key", 8) == F.col("parent")).select(
        "key",
        "occurrences",
        _per_bit_array(
            lambda bit: parent_prob[bit] + residual_weight[bit] * F.col("mixed")[bit]
        ).alias("mixed"),
        _per_bit_array(lambda bit: residual_weight[bit] * F.col("rest")[bit]).alias(
            "rest"
        ),
    )


def _per_bit_array(element_fn: Callable[[int], Column]) -> Column:
    return F.array(*map(element_fn, range(8)))


def _compute_node_weights(ngrams: pa.RecordBatch, context_len: int) -> Columns:
    """Compute level rows for a batch of complete contexts. N-grams without ``split`` are leaves."""
    byte, context = np.divmod(ngrams["key"].to_numpy()[:, None], 256**context_len)
    remaining_bits = np.arange(8, 0, -1)
    nodes = (((256 | byte) >> remaining_bits << 8 * context_len) | context).ravel()
    bits = (byte >> (remaining_bits - 1) & 1).ravel()

    _, first_idx, node_idx = np.unique(nodes, return_index=True, return_inverse=True)
    train_counts = np.repeat(ngrams["learned"].to_numpy(), 8)
    counts = np.bincount(2 * node_idx + bits, train_counts, 2 * len(first_idx)).reshape(
        -1, 2
    )
    kt_estimate = (counts[node_idx, bits] + 0.5) / (counts.sum(axis=1)[node_idx] + 1)

    kt_log_prob = _kt_log_probability(counts)
    weighted_log_prob = np.zeros(len(nodes))
    if "split" in ngrams.column_names:
        split_log_prob = np.bincount(node_idx, ngrams["split"].flatten().to_numpy())
        weighted_log_prob[first_idx] = np.logaddexp(
            kt_log_prob, split_log_prob
        ) - math.log(2)
        kt_weight = (0.5 + 0.5 * np.tanh((kt_log_prob - split_log_prob) / 2))[node_idx]
    else:
        weighted_log_prob[first_idx], kt_weight = kt_log_prob, np.ones(len(nodes))

    per_node = {
        "mixed": kt_weight * kt_estimate,
        "rest": 1 - kt_weight,
        "weighted": weighted_log_prob,
    }
    offsets = 8 * np.arange(len(ngrams) + 1)
    return {
        **{name: ngrams[name] for name in ("key", "learned", "occurrences")},
        **{
            name: RaggedArray(values, offsets).to_lists()
            for name, values in per_node.items()
        },
    }


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence with the given counts of zeros and ones."""
    gamma_args = np.column_stack([counts + 0.5, counts.sum(axis=1) + 1])
    unique_args, inverse_idx = np.unique(gamma_args, return_inverse=True)
    log_gammas = np.fromiter(map(math.lgamma, unique_args.tolist()), float)
    lgamma_zeros, lgamma_ones, lgamma_total = log_gammas[inverse_idx.reshape(-1, 3)].T
    return lgamma_zeros + lgamma_ones - lgamma_total - 2 * math.lgamma(0.5)

"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

Build the sequences with ``assemble_sequences(pack_documents(docs, end_id), pad_id)``.
Token ids are stored as little-endian unsigned 32-bit integers in binary columns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray, concat_ranges
from barograph.llm.corpus import text_or_empty
from barograph.llm.cutting_stock import Pattern, plan_with_cuts
from barograph.llm.tasks import Columns, ddl_to_arrow_schema, map_texts, share
from barograph.llm.tokenizer import ID_TYPE, TextEncoder
from barograph.operators.ordered import OrderedGroups
from barograph.session import materialize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, size long"
)
_ASSIGNMENT_SCHEMA = (
    "size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing documents into sequences of ``capacity`` tokens.

    The planner rounds lengths up into ``length_classes`` buckets, which by default adds at most
    three padding tokens per piece. Pieces are split further only if padding would exceed
    approximately ``max_padding``.
    """

    capacity: int = 1024
    length_classes: int = 256
    max_padding: float = 0.01

    @property
    def unit(self) -> int:
        """Number of tokens per size unit."""
        return math.ceil(self.capacity / self.length_classes)

    @property
    def units(self) -> int:
        """Sequence capacity in size units."""
        return self.capacity // self.unit


def pack_documents(
    docs: DataFrame,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    vocabulary: str | None = None,
    summarise: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, split it into pieces and assign them to sequences.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, a
    zero-based ``sequence_id`` and an ``offset`` that keeps pieces contiguous. A null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and rows with a null id are packed
    normally. ``summarise`` can replace the token ids with a smaller value before the shuffle.

    Documents are split at multiples of the sequence capacity. Only the histogram of piece sizes is
    collected to the driver. The resulting plan allocates slots for each size, which pieces fill in
    order of id and start. If the plan requires further splits, the texts are tokenized again.
    """
    encoder = share(docs.sparkSession, TextEncoder(vocabulary))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(docs))

    def materialize_pieces(cuts: Mapping[int, Pattern]) -> DataFrame:
        def encode_and_split(batch: pa.RecordBatch) -> Columns:
            return _split_documents(
                batch["doc_id"],
                encoder.value.encode(batch["text"], end_id),
                packing,
                cuts,
            )

        pieces = map_texts(texts, encode_and_split, _PIECE_SCHEMA)
        return materialize(pieces.withColumn("ids", summarise(F.col("ids"))))

    initial_pieces = materialize_pieces({})
    demand = dict(initial_pieces.groupBy("size").count().collect())
    cuts, plan = plan_with_cuts(demand, packing.units, packing.max_padding)
    return _place(materialize_pieces(cuts) if cuts else initial_pieces, plan)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, padded ``ids``, ``n_tokens`` and ``offsets``.

    The offsets mark piece boundaries, which attention should not cross. A sequence is padded to
    capacity unless its length is a power of two, in which case it can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad(concatenated, F.lit(packing.capacity * ID_TYPE.itemsize), padding)
    ids = (
        F.when(F.bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("ids")
    )
    return sequences.select(
        "sequence_id", ids, "n_tokens", F.col("pieces.offset").alias("offsets")
    )


def _split_documents(
    doc_ids: pa.Array,
    ids: RaggedArray,
    packing: PackingConfig,
    cuts: Mapping[int, Pattern],
) -> Columns:
    def compute_sizes(bounds: np.ndarray) -> np.ndarray:
        return np.minimum(-(-np.diff(bounds) // packing.unit), packing.units)

    counts = -(-ids.lengths // packing.capacity)
    starts = np.repeat(ids.offsets[:-1], counts) + packing.capacity * concat_ranges(
        0, counts
    )
    bounds = [np.append(starts, len(ids.values))]
    initial_sizes = compute_sizes(bounds[0])
    for size, parts in cuts.items():
        bounds += [
            starts[initial_sizes == size] + packing.unit * offset
            for offset in accumulate(parts[:-1])
        ]
    pieces = RaggedArray(ids.values, np.sort(np.concatenate(bounds)))
    doc_indices = ids.offsets.searchsorted(pieces.offsets[:-1], "right") - 1
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": pieces.offsets[:-1] - ids.offsets[doc_indices],
        "length": pieces.lengths,
        "ids": pieces.to_binary(),
        "doc_tokens": ids.lengths[doc_indices],
        "size": compute_sizes(pieces.offsets),
    }


def _place(pieces: DataFrame, plan: Counter[Pattern]) -> DataFrame:
    with_tiebreaker = pieces.withColumn("tie", F.xxhash64(*pieces.columns))
    size_groups = OrderedGroups.sorted_by(
        with_tiebreaker, ["size"], ["doc_id", "start", "tie"]
    )
    # Small enough to broadcast: a plan has at most about two patterns per size.
    assignments = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_assignments(plan))
    )
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (
        size_groups.total_before("rank", F.lit(1))
        .rows.join(assignments, "size")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .select(*pieces.drop("size").columns, "sequence_id", "offset")
    )


def _build_assignments(plan: Counter[Pattern]) -> pa.Table:
    """Return the range of piece ranks assigned to each pattern's sequences, per size."""
    schema = ddl_to_arrow_schema(_ASSIGNMENT_SCHEMA)
    assignments = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            end_rank = next_rank[size] + per_sequence * n_sequences
            values = size, next_rank[size], end_rank, per_sequence, first_sequence
            assignments.append(dict(zip(schema.names, values, strict=True)))
            next_rank[size] = end_rank
        first_sequence += n_sequences
    return pa.Table.from_pylist(assignments, schema)

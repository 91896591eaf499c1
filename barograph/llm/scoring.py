"""Score text likelihood with a byte-level context-tree model and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray
from barograph.llm.context_tree import byte_grams, compute_ngram_probabilities
from barograph.llm.corpus import materialize_parquet
from barograph.llm.key_sums import MAX_BROADCAST_KEYS, KeyTable, sum_over_keys
from barograph.llm.tasks import count_keys_per_partition
from barograph.llm.texts import tokenize_whitespace

CONTEXT_BYTES = 4

_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = CONTEXT_BYTES,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Returns one row per input row, with ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability of the text's bytes (A-Z lower-cased) and end marker, using
      context-tree weighting over ``depth`` bytes. ``bits_per_byte`` is its average code length.
    - ``base_score``: the log10 probability of its words and one end token under a unigram model
      with add-one smoothing. ``n_tokens`` counts these tokens, ``n_known`` counts those seen in
      training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text consists of only the end marker. Duplicate rows are each trained on and
    scored. With no training data, every byte costs eight bits.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(F.col("doc_id").cast("bigint"), is_held_out, "text")

    extract_ngrams = partial(byte_grams, depth=depth)
    ngrams = materialize_parquet(
        compute_ngram_probabilities(_count_keys(texts, extract_ngrams), depth)
    )

    train_count = F.col("learned")
    words = _count_keys(texts, _tokenize).withColumns(
        {
            "one": F.lit(1.0),
            "known": F.signum(train_count),
            "log_counts": F.log10(train_count + 1),
        }
    )
    train_tokens, vocab_size = words.agg(
        F.zeroifnull(F.sum(train_count)), F.count_if(train_count > 0)
    ).first()
    log_total = math.log10(train_tokens + vocab_size + 1)

    tables = {
        "grams": KeyTable(ngrams, ["score"], extract_ngrams),
        "words": KeyTable(words, ["one", "known", "log_counts"], _tokenize),
    }
    with_byte_counts = texts.withColumn(
        "n_bytes", F.zeroifnull(F.octet_length("text")) + 1
    )
    return sum_over_keys(with_byte_counts, tables, max_broadcast_keys).select(
        "doc_id",
        "held_out",
        F.col("one").cast("bigint").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("one") * log_total).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = tokenize_whitespace(texts)
    return RaggedArray(words.values.view(np.int64), words.offsets).ended_with(
        _END_TOKEN
    )


def _count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Count each ``key`` in all texts (``occurrences``) and in the training texts (``learned``)."""

    def extract_labelled_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[str, np.ndarray]]:
        yield "scored", extract_keys(batch["text"].filter(batch["held_out"])).values
        yield "learned", extract_keys(
            batch["text"].filter(pc.invert(batch["held_out"]))
        ).values

    train_count = F.when(F.col("label") == "learned", F.col("times")).otherwise(0)
    by_key = count_keys_per_partition(
        texts.select("held_out", "text"), extract_labelled_keys
    ).groupBy("key")
    return materialize_parquet(
        by_key.agg(
            F.sum(train_count).alias("learned"), F.sum("times").alias("occurrences")
        )
    )

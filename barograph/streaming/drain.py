"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all currently available data to ``write_batch`` in micro-batches, then return.

    Progress is committed to ``checkpoint_path`` only after a batch is written. If the query stops
    in between, the same rows are replayed with the same batch ID.
    """
    query = (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

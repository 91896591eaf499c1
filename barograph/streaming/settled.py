"""A summary of finalized staging partitions that lets the loader skip their files.

Staging grows without bound, so just listing its files would soon take longer than loading a batch.
It is partitioned by load date, so older partitions are immutable. A single scan of each gives all
that later batches need: its maximum id and the last offset of each topic partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from barograph.operators.offsets import OffsetRange
from barograph.sources.warehouse import Warehouse

# A load date is finalized this long after it ends, since an in-flight batch may still write to it.
_GRACE_PERIOD = timedelta(days=1)


@dataclass(frozen=True)
class FinalizedStaging:
    """High-water marks of the rows staged up to and including the load date ``through``."""

    through: str | None = None
    highest_id: int = 0
    last_offsets: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, warehouse: Warehouse) -> FinalizedStaging:
        """Update the stored summary with any newly finalized load dates and return it."""
        marker = warehouse.marker("settled_staging")
        summary = cls(**(marker.read() or {}))
        cutoff_date = (datetime.now(UTC) - _GRACE_PERIOD).date().isoformat()
        finalized_dates = [
            load_date for load_date in warehouse.load_dates() if load_date < cutoff_date
        ]
        if not finalized_dates or finalized_dates[-1] <= (summary.through or ""):
            return summary

        finalized_df = warehouse.staged(after=summary.through).filter(
            F.col("load_date") <= finalized_dates[-1]
        )
        high_water_marks = (
            finalized_df.groupBy("kafka_partition").max("kafka_offset", "id").collect()
        )
        last_offsets = dict(summary.last_offsets)
        for partition, offset, _ in high_water_marks:
            last_offsets[str(partition)] = max(
                offset, last_offsets.get(str(partition), offset)
            )
        highest_id = max(
            [summary.highest_id, *(last_id for _, _, last_id in high_water_marks)]
        )
        updated_summary = cls(finalized_dates[-1], highest_id, last_offsets)
        marker.write(asdict(updated_summary))
        return updated_summary

    def may_hold(self, offset_ranges: Sequence[OffsetRange]) -> bool:
        """Return whether any offset range may overlap the finalized rows, as in a replay."""
        return any(
            offset_range.first <= last_offset
            and offset_range.partition in (None, int(partition))
            for offset_range in offset_ranges
            for partition, last_offset in self.last_offsets.items()
        )

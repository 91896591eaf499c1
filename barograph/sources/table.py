"""Parquet tables that are read and written according to a ``TableDefinition``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.schemas import TableDefinition, to_ddl
from barograph.session import cached, run_concurrently, materialize
from barograph.sources import files

Combine = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeResult:
    """The leaf directories that a merge's source rows map to, and those actually written."""

    touched: list[str]
    written: list[str]

    @property
    def partitions(self) -> list[str]:
        """The sorted, distinct partition values of the source rows."""
        return sorted(
            {leaf_dir.split("/")[0].partition("=")[2] for leaf_dir in self.touched}
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports one writer at a time.

    Partitions are identified by their string value, such as ``"2026-03-01"``. A table with a
    ``namespace`` is also registered in the session catalog so it can be queried with SQL.
    """

    spark: SparkSession
    definition: TableDefinition
    parent: str
    namespace: str | None = None

    @property
    def path(self) -> str:
        """The table's root directory."""
        return f"{self.parent}/{self.definition.name}"

    def create(self) -> None:
        """Create the table if it doesn't exist, preserving any existing rows."""
        files.make_dirs(self.spark, self.path)
        self._register()

    def partitions(self) -> list[str]:
        """Return the sorted values of the existing partition directories."""
        if self.definition.partitioning is None:
            return []
        prefix = f"{self.definition.partitioning.column}="
        names = files.list_names(self.spark, self.path)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``df``."""
        values_df = df.select(
            self.definition.partitioning.derive().alias("value")
        ).distinct()
        return sorted(
            row[0] for row in values_df.select(F.col("value").cast("string")).collect()
        )

    def versions(self) -> dict[str, str]:
        """Map each partition with files to a hash of its file names, which changes on every write."""
        digests = defaultdict(sha256)
        prefix = f"/{self.definition.partitioning.column}="
        for path in sorted(self.read().inputFiles()):
            partition, _, name = path.rpartition(prefix)[2].partition("/")
            digests[partition].update(name.encode())
        return {partition: digest.hexdigest() for partition, digest in digests.items()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            return self._read(
                [self.path] if files.exists(self.spark, self.path) else []
            )
        existing_partitions = sorted({*partitions} & {*self.partitions()})
        return self._read([self._folder(value) for value in existing_partitions])

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions or buckets that ``df`` maps to."""
        return self.read_folders(self._folders_of(df))

    def read_folders(self, leaf_dirs: Iterable[str]) -> DataFrame:
        """Read the leaf directories reported in a :class:`MergeResult`."""
        return self._read(self._present(leaf_dirs))

    def stream(self) -> DataFrame:
        """Stream rows as they are appended. Rewriting the table emits duplicates."""
        return files.stream_parquet(self.spark, self.path, self.definition.schema)

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows. Set ``arranged`` to skip the shuffle if ``df`` has one partition per file."""
        self._write(df, "append", arranged)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be read from this table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions or buckets that ``df`` maps to."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def empty_partitions(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions."""

        def truncate(value: str) -> None:
            # A partitioned write of an empty DataFrame produces no data files, not even empty ones.
            writer = (
                self.read([])
                .write.mode("overwrite")
                .options(partitionOverwriteMode="static")
            )
            writer.partitionBy(self.definition.partitioning.column).parquet(
                self._folder(value)
            )

        existing_partitions = {*partitions} & {*self.partitions()}
        run_concurrently(
            self.spark, *[partial(truncate, value) for value in existing_partitions]
        )
        self._register()

    def upsert(self, df: DataFrame) -> MergeResult:
        """Insert rows, replacing existing rows that have the same key. See :meth:`merge`."""
        key_cols = list(self.definition.key)
        return self.merge(
            df, lambda old, new: old.join(new, key_cols, "left_anti").unionByName(new)
        )

    def merge(self, df: DataFrame, combine: Combine) -> MergeResult:
        """Merge ``df`` into the table by writing ``combine(target_df, source_df)`` for its keys.

        ``combine`` must return one row per key. Unchanged rows don't trigger a write. New keys are
        appended, and a leaf directory is rewritten only if one of its existing rows has changed.
        """
        self.finish_merge()
        with cached(df):
            source_df = self._typed(df)
            affected_dirs = self._folders_of(df)
            existing_paths = self._present(affected_dirs)
            target_df = self._typed(self._read(existing_paths))
            if existing_paths:
                return MergeResult(
                    affected_dirs,
                    self._apply(self._changes(target_df, source_df, combine)),
                )
            if affected_dirs:
                self.append(combine(target_df, source_df))
            return MergeResult(affected_dirs, affected_dirs)

    def _changes(
        self, target_df: DataFrame, source_df: DataFrame, combine: Combine
    ) -> DataFrame:
        """Return the new or changed combined rows, with ``_replaces`` flagging the updates."""
        key_cols = list(self.definition.key)
        row_struct = F.struct(*self.definition.columns)
        with cached(target_df.join(source_df, key_cols, "left_semi")) as matched_df:
            combined_df = self._typed(combine(matched_df, source_df))
            joined_df = combined_df.join(
                matched_df.select(*key_cols, row_struct.alias("_stored")),
                key_cols,
                "left",
            )
            metadata_cols = {
                "_replaces": F.isnotnull("_stored"),
                "_folder": self._folder_name(),
            }
            changes_df = joined_df.filter(~row_struct.eqNullSafe(F.col("_stored")))
            return materialize(changes_df.withColumns(metadata_cols).drop("_stored"))

    def _apply(self, changes_df: DataFrame) -> list[str]:
        flags_df = changes_df.groupBy("_folder").agg(
            F.bool_or("_replaces").alias("_rewritten")
        )
        needs_rewrite = dict(flags_df.collect())
        changes_df = changes_df.join(F.broadcast(flags_df), "_folder")
        if not all(needs_rewrite.values()):
            self.append(changes_df.filter(~F.col("_rewritten")))
        if rewrite_paths := self._present(filter(needs_rewrite.get, needs_rewrite)):
            unchanged_df = self._read(rewrite_paths).join(
                changes_df, list(self.definition.key), "left_anti"
            )
            self._swap_in(
                self._typed(unchanged_df).union(
                    self._typed(changes_df.filter("_rewritten"))
                )
            )
        return list(needs_rewrite)

    def finish_merge(self) -> None:
        """Commit the staged output of a pending merge, if there is one."""
        merge_id = self._pending_merge.read()
        if merge_id:
            reader = self.spark.read.schema(self.definition.schema)
            self.replace_partitions(reader.parquet(f"{self.path}/_merge/{merge_id}"))
            self._pending_merge.write(None)

    def _swap_in(self, merged_df: DataFrame) -> None:
        """Overwrite partitions with rows that were partly read from those same partitions.

        Spark overwrites a partition by deleting the old directory and then renaming the new one,
        so a crash in between would lose data. The merged rows are therefore staged in a temporary
        directory first, which lets the next merge complete an interrupted overwrite.
        """
        with files.work_folder(self.spark, f"{self.path}/_merge") as temp_dir:
            merged_df.write.mode("append").parquet(temp_dir)
            self._pending_merge.write(temp_dir.rpartition("/")[2])
            self.finish_merge()

    @property
    def _pending_merge(self) -> files.ProgressMarker:
        return files.ProgressMarker(self.spark, f"{self.path}/_merge/pending.json")

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.definition.partitioning.column}={partition}"

    def _folder_name(self) -> Column:
        """Return an expression for each row's leaf directory, relative to the table root."""
        segments = [
            F.concat(F.lit(f"{level.column}="), level.derive().cast("string"))
            for level in self.definition.levels
        ]
        return F.concat_ws("/", *segments)

    def _folders_of(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select(self._folder_name()).distinct().collect()]

    def _present(self, leaf_dirs: Iterable[str]) -> list[str]:
        paths = [f"{self.path}/{leaf_dir}" for leaf_dir in sorted(leaf_dirs)]
        return [path for path in paths if files.exists(self.spark, path)]

    def _read(self, paths: list[str]) -> DataFrame:
        columns = self.definition.stored_columns
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).filter(F.lit(False))
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*columns)

    @property
    def _file_schema(self) -> str:
        partition_types = {
            level.column: level.data_type for level in self.definition.levels
        }
        return to_ddl({**self.definition.columns, **partition_types})

    def _typed(self, df: DataFrame) -> DataFrame:
        columns = self.definition.columns
        return df.selectExpr(
            *[f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in columns.items()]
        )

    def _write(
        self, df: DataFrame, mode: str, arranged: bool = False, **options: str
    ) -> None:
        """Write a few sorted files per partition. Both shuffle strategies split large partitions."""
        definition = self.definition
        partition_cols = {level.column: level.derive() for level in definition.levels}
        df = self._typed(df).withColumns(partition_cols)
        sort_cols = [*partition_cols, *(definition.key or list(definition.columns)[:1])]
        if definition.key_ranges and not arranged:
            df = df.repartitionByRange(*sort_cols)
        elif not arranged:
            df = df.hint("rebalance", *partition_cols)
        writer = files.isolated_writer(
            df.sortWithinPartitions(*sort_cols), mode
        ).options(**options)
        writer.partitionBy(*partition_cols).parquet(self.path)
        self._register()

    def _register(self) -> None:
        if self.namespace is None:
            return
        table_name = f"`{self.namespace}`.`{self.definition.name}`"
        partition_cols = ", ".join(level.column for level in self.definition.levels)
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}` LOCATION :path",
            {"path": files.qualify_path(self.spark, self.parent)},
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self._file_schema}) "
            f"USING parquet {partition_clause} LOCATION :path",
            {"path": files.qualify_path(self.spark, self.path)},
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(table_name)
        self.spark.catalog.refreshTable(table_name)

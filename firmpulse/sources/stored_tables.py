"""Incrementally loaded Parquet tables. Any load can be interrupted and safely retried.

* :class:`AppendTable` is append-only.
* :class:`LoadLog` stores every load as received.
* :class:`MergeTable` merges the rows of all loads with a combine function, such as last-write-wins.
* :class:`UpsertTable` supports upserts and deletes.
"""

import json
import secrets
from collections.abc import Callable, Container, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    month,
    pmod,
    struct,
    year,
)
from pyspark.sql.types import StructType

from firmpulse.sources.filesystem import Location
from firmpulse.sources.versions import Version, VersionedFolder

Step = Callable[[DataFrame], DataFrame]
# The data one commit wrote to one partition, as (version name, size in bytes).
Run = tuple[str, int]
# The runs of each partition, oldest first.
Runs = dict[int, list[Run]]

KEY_BUCKETS = 16

_ROWS, _RECEIPTS = "rows", "receipts"
_PARTITION_COLUMN = "partition_no"
_MANIFEST = "_runs.json"


def month_partition(column: str) -> Column:
    """Return the monthly partition number of a date or timestamp column, consistent with :func:`month_index`."""
    return coalesce(12 * year(column) + month(column), lit(0))


def month_index(day: date) -> int:
    return 12 * day.year + day.month


def hash_partition(column: str) -> Column:
    """Return the hash bucket number for a key that has no date to partition by."""
    return pmod(F.hash(column), lit(KEY_BUCKETS))


def collect_partitions(df: DataFrame, partition: Column) -> list[int]:
    """Collect the distinct partition numbers in ``df``. The result is bounded by the number of months or buckets."""
    return [
        partition_no for (partition_no,) in df.select(partition).distinct().collect()
    ]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(c.dataType).alias(c.name) for c in schema])
        .limit(0)
    )


class AppendTable:
    """An append-only plain Parquet table, readable by any tool, whose keys are unique within each partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: str | None = None,
    ):
        self._spark = spark
        self._location = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._partition = partition

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self._location.exists():
            return empty_table(self._spark, self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .parquet(self._location.path)
            .select(self._schema.names)
        )
        return (
            df
            if partitions is None
            else df.filter(col(self._partition).isin(*partitions))
        )

    def without_stored(
        self, df: DataFrame, partitions: Sequence | None = None
    ) -> DataFrame:
        """Return the rows whose key is not stored yet. Scans only the key columns of the given partitions."""
        return df.join(self.read(partitions).select(self._key), self._key, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows that have already been filtered with :meth:`without_stored`."""
        # With the default attempt id, the commit would also pick up completed task output from a killed job.
        attempt_id = secrets.randbits(30) + 1
        writer = df.select(self._schema.names).write.option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(self._location.path, mode="append", partitionBy=self._partition)


class LoadLog:
    """An append-only log that commits one immutable directory per load."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema)

    def has_load(self, load_id: str) -> bool:
        return self._versions.newest(load_id) is not None

    def append(self, df: DataFrame, load_id: str) -> None:
        with self._versions.commit(load_id) as path:
            _cast_to_schema(df, self._schema).write.parquet(path)

    def read(self) -> DataFrame:
        return _scan(
            self._spark,
            list(map(self._versions.path_of, self._versions.newest_first())),
            self._schema,
        )


class MergeTable:
    """A merge-on-read table whose content is ``combine`` applied to the rows of all its loads.

    ``combine`` must be associative and commutative: earlier partial merges must not change its result. A load
    then costs only its own size, because it is committed as new runs and readers merge the existing runs.
    Rows that are merged together must have the same ``partition`` number. Reads support partition pruning,
    and each partition is compacted independently once it has more than ``max_pending`` runs. Compaction is
    size-tiered: a run is rewritten only when the newer runs together are as large, so write amplification
    is logarithmic.

    If ``combine`` is not idempotent (e.g. it counts rows), the same input must not be merged twice. Such a
    table declares a ``receipt_schema`` and commits the ids of the processed inputs with each load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Step,
        receipt_schema: str | None = None,
        max_pending: int = 16,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._path = path
        self._schemas = {_ROWS: StructType.fromDDL(schema)}
        if receipt_schema:
            self._schemas[_RECEIPTS] = StructType.fromDDL(receipt_schema)
        self._combine = combine
        self._max_pending = max_pending
        self._partition = partition

    def has_load(self, load_id: str) -> bool:
        return self._versions.newest(load_id) is not None

    def merge(
        self, df: DataFrame, load_id: str, receipts: DataFrame | None = None
    ) -> None:
        """Commit a load atomically."""
        self._add(self._combine(df), load_id, receipts)

    def read(
        self, key_filter: Step | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the merged rows of all partitions, or only the given ones.

        ``key_filter`` runs before the merge to avoid shuffling other keys, so it must keep all or none of a key's rows.
        """
        runs_by_partition = {
            no: runs
            for no, runs in self._manifest()[_ROWS].items()
            if partitions is None or no in partitions
        }
        df = (
            key_filter(self._scan(_ROWS, runs_by_partition))
            if key_filter
            else self._scan(_ROWS, runs_by_partition)
        )
        is_compacted = all(len(runs) == 1 for runs in runs_by_partition.values())
        return (df if is_compacted else self._combine(df)).select(
            self._schemas[_ROWS].names
        )

    def receipts(self) -> DataFrame:
        return self._scan(_RECEIPTS, self._manifest()[_RECEIPTS])

    def compact(self) -> None:
        """Compact every partition that has multiple runs, so that reading the table is a plain scan."""
        self._rewrite(
            lambda dataset, _, runs: runs if dataset == _ROWS and len(runs) > 1 else []
        )

    def retain(self, row_filter: Step, partitions: Container[int]) -> None:
        """Rewrite the given partitions, keeping only the merged rows that pass ``row_filter``."""
        self._rewrite(
            lambda dataset, no, runs: (
                runs if dataset == _ROWS and no in partitions else []
            ),
            row_filter,
        )

    def _add(
        self, df: DataFrame, load_id: str, receipts: DataFrame | None = None
    ) -> None:
        self._commit(
            load_id,
            self._manifest(),
            {_ROWS: df} | ({} if receipts is None else {_RECEIPTS: receipts}),
        )
        self._rewrite(
            lambda _, __, runs: (
                _select_runs_to_compact(runs) if len(runs) > self._max_pending else []
            )
        )

    def _rewrite(
        self,
        select_runs: Callable[[str, int, list[Run]], list[Run]],
        row_filter: Step = lambda df: df,
    ) -> None:
        """Compact the runs returned by ``select_runs`` into one run per partition. They must be its newest runs."""
        manifest, datasets = self._manifest(), {}
        for dataset, runs_by_partition in manifest.items():
            selected = {
                no: select_runs(dataset, no, runs)
                for no, runs in runs_by_partition.items()
            }
            if any(selected.values()):
                df = self._scan(dataset, selected)
                datasets[dataset] = (
                    row_filter(self._combine(df)) if dataset == _ROWS else df
                )
                remaining = {
                    no: runs[: len(runs) - len(selected[no])]
                    for no, runs in runs_by_partition.items()
                }
                manifest[dataset] = {no: runs for no, runs in remaining.items() if runs}
        if datasets:
            self._commit("compacted", manifest, datasets)

    def _commit(
        self, label: str, manifest: dict[str, Runs], datasets: dict[str, DataFrame]
    ) -> None:
        with self._versions.commit(label) as path:
            version_dir = Location(self._spark, path)
            for dataset, df in datasets.items():
                partitioned_df = _with_partition_column(
                    _cast_to_schema(df, self._schemas[dataset]),
                    self._partition if dataset == _ROWS else None,
                )
                partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                    f"{path}/{dataset}"
                )
                for name in (version_dir / dataset).children():
                    if name.startswith(f"{_PARTITION_COLUMN}="):
                        run = (
                            path.rpartition("/")[2],
                            (version_dir / f"{dataset}/{name}").total_size(),
                        )
                        manifest[dataset].setdefault(
                            int(name.partition("=")[2]), []
                        ).append(run)
            (version_dir / _MANIFEST).write_text(
                json.dumps(
                    {dataset: list(runs.items()) for dataset, runs in manifest.items()}
                )
            )

    def _manifest(self) -> dict[str, Runs]:
        """Load the latest commit's manifest, which lists the active runs of each dataset and partition."""
        latest_version = self._versions.newest()
        manifest_file = latest_version and Location(
            self._spark, f"{self._versions.path_of(latest_version)}/{_MANIFEST}"
        )
        raw_manifest = json.loads(manifest_file.read_text()) if manifest_file else {}
        return {
            dataset: dict(raw_manifest.get(dataset, ())) for dataset in self._schemas
        }

    def _scan(self, dataset: str, runs_by_partition: Runs) -> DataFrame:
        paths = [
            f"{self._path}/{name}/{dataset}/{_PARTITION_COLUMN}={no}"
            for no, runs in runs_by_partition.items()
            for name, _ in runs
        ]
        return _scan(self._spark, paths, self._schemas[dataset])


class UpsertTable(MergeTable):
    """A table with one row per key and last-write-wins semantics, based on commit order.

    The ``partition`` number, if any, must be derived from the key alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        changelog_schema = f"{schema}, _deleted boolean, _load bigint"
        super().__init__(
            spark, path, changelog_schema, self._last_change, partition=partition
        )
        self._key = list(key)

    def _last_change(self, changes: DataFrame) -> DataFrame:
        values = struct(*(name for name in changes.columns if name not in self._key))
        return (
            changes.groupBy(self._key)
            .agg(max_by(values, "_load").alias("last"))
            .select(*self._key, "last.*")
        )

    def read(
        self, key_filter: Step | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        return (
            super()
            .read(key_filter, partitions)
            .filter(~col("_deleted"))
            .drop("_deleted", "_load")
        )

    def upsert(self, df: DataFrame, load_id: str) -> None:
        """Insert or update rows. ``df`` must not contain duplicate keys."""
        self._apply(df.withColumn("_deleted", lit(False)), load_id)

    def replace(
        self,
        df: DataFrame,
        key_filter: Step,
        load_id: str,
        partitions: Container[int] | None = None,
    ) -> None:
        """Replace the rows selected by ``key_filter``, which must lie within ``partitions``, with ``df``.

        Only the diff is written: inserted and updated rows, and tombstones for deleted ones.
        """
        current_df = self.read(key_filter, partitions)
        values = struct(*(name for name in current_df.columns if name not in self._key))
        source_df = df.select(*self._key, values.alias("wanted"))
        target_df = current_df.select(*self._key, values.alias("stored"))
        changes = source_df.join(target_df, self._key, "full").filter(
            ~col("wanted").eqNullSafe(col("stored"))
        )
        self._apply(
            changes.select(*self._key, "wanted.*", isnull("wanted").alias("_deleted")),
            load_id,
        )

    def _apply(self, changes: DataFrame, load_id: str) -> None:
        self._add(
            changes.withColumn("_load", lit(self._versions.next_number())), load_id
        )


def _select_runs_to_compact(runs: list[Run]) -> list[Run]:
    """Return the runs starting at the oldest one no larger than all newer runs combined, or else the last two."""
    sizes = [size for _, size in runs]
    return runs[
        next((i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2) :
    ]


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([col(column.name).cast(column.dataType) for column in schema])


def _with_partition_column(df: DataFrame, partition: Column | None) -> DataFrame:
    if partition is None:
        return df.withColumn(_PARTITION_COLUMN, lit(0))
    # Rebalance so that tasks do not each write a small file to every partition. Large partitions are still split.
    return df.withColumn(_PARTITION_COLUMN, partition).hint(
        "rebalance", _PARTITION_COLUMN
    )


def _scan(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )

"""Publish snapshots as single files with fixed names, for consumers that track changes between refreshes."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from firmpulse.plans.ingest.datasets import DATASETS, Dataset
from firmpulse.sources.filesystem import Location
from firmpulse.sources.line_files import read_lines
from firmpulse.sources.scratch import materialize
from firmpulse.sources.snapshots import publish_cells
from firmpulse.sources.stored_tables import empty_table
from firmpulse.sources.tables import Tables


@dataclass(frozen=True)
class LakeFiles:
    """One CSV file per dataset in ``folder``. ``file_names`` overrides the default file name per dataset."""

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)

    def file_name(self, dataset: Dataset) -> str:
        return self.file_names.get(dataset.name, f"{dataset.file_name}.csv")

    def publish(self, tables: Tables) -> None:
        """Atomically replace each file. An empty dataset leaves its existing file unchanged."""
        for dataset in DATASETS.values():
            rows, report = dataset.build(
                tables[dataset.list_table], tables[dataset.response_table]
            )
            if not report.filter(col("n_rows") > 0).isEmpty():
                layout = dataset.file_layout
                publish_cells(
                    rows.select(layout.cells()),
                    layout,
                    self.folder,
                    self.file_name(dataset),
                )

    def publish_changes(self, tables: Tables) -> DataFrame:
        """Publish the files and return the records whose occurrence count changed."""
        counts_before = materialize(self._record_counts("n_before"))
        self.publish(tables)
        joined = counts_before.join(
            self._record_counts("n_after"), ["dataset", "record_text"], "full"
        ).fillna(0)
        return joined.filter(col("n_before") != col("n_after"))

    def _record_counts(self, count_col: str) -> DataFrame:
        records = [
            empty_table(
                self.spark, StructType.fromDDL("dataset string, record_text string")
            )
        ]
        for dataset in DATASETS.values():
            file = Location(self.spark, self.folder).child(self.file_name(dataset))
            if file.exists():
                lines = read_lines(self.spark, file.path, quoted_breaks=True).filter(
                    ~col("is_header")
                )
                records.append(lines.select(lit(dataset.name), "line_text"))
        return (
            reduce(DataFrame.union, records)
            .groupBy("dataset", "record_text")
            .agg(count("*").alias(count_col))
        )

"""Publish datasets as snapshots without losing existing data to a provider outage or an interrupted run."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from firmpulse.functions.numbers import whole_number
from firmpulse.plans.ingest.datasets import DATASETS, Dataset
from firmpulse.plans.ingest.responses import FAILED, MALFORMED
from firmpulse.sources.csv_files import CsvLayout
from firmpulse.sources.snapshots import NOT_FOUND, PUBLISHED, Snapshot
from firmpulse.sources.tables import Tables

log = logging.getLogger(__name__)

REPORT_FILE = CsvLayout(
    ",", ("request_key", "status", "n_rows"), parsers={"n_rows": whole_number}
)


def new_run_id() -> str:
    return uuid4().hex


def _summary_columns(dataset: Dataset) -> list[Column]:
    n_rows = coalesce(F.sum("n_rows"), lit(0))
    return [
        lit(dataset.name).alias("dataset"),
        when(n_rows > 0, PUBLISHED).otherwise(NOT_FOUND).alias("status"),
        count("*").alias("n_keys"),
        count_if(col("n_rows") > 0).alias("n_keys_with_rows"),
        n_rows.alias("n_rows"),
        count_if(col("status").isin(FAILED, MALFORMED)).alias("n_faulty"),
    ]


@dataclass(frozen=True)
class RefreshRun:
    """A single refresh of the snapshots in ``folder``. Reusing a ``run_id`` resumes that run.

    A report is written alongside each snapshot with one row per request key, giving its status
    (failed, malformed, empty or ok) and row count.
    """

    spark: SparkSession
    folder: str
    run_id: str = field(default_factory=new_run_id)
    file_names: Mapping[str, str] = field(default_factory=dict)

    def file_name(self, dataset: Dataset) -> str:
        return self.file_names.get(dataset.name, dataset.file_name)

    def snapshot(self, dataset: Dataset) -> Snapshot:
        return Snapshot(
            self.spark, f"{self.folder}/{self.file_name(dataset)}", dataset.file_layout
        )

    def report(self, dataset: Dataset) -> Snapshot:
        return Snapshot(
            self.spark, f"{self.snapshot(dataset).path}_report", REPORT_FILE
        )

    def refresh(
        self, dataset: Dataset, reference_list: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Publish a dataset and return its rows. If it is empty, the previous snapshot is retained."""
        rows, report = dataset.build(reference_list, responses)
        observation = Observation()
        self.report(dataset).overwrite(
            report.observe(observation, *_summary_columns(dataset)), self.run_id
        )
        metrics = Row(**observation.get)
        if metrics.status == PUBLISHED:
            self.snapshot(dataset).overwrite(rows, self.run_id)
        all_keys_ok = (
            metrics.status == PUBLISHED
            and metrics.n_keys_with_rows == metrics.n_keys
            and not metrics.n_faulty
        )
        log.log(
            logging.INFO if all_keys_ok else logging.WARNING,
            "%(dataset)s %(status)s: %(n_rows)d rows from %(n_keys_with_rows)d of %(n_keys)d keys, "
            "%(n_faulty)d failed or cut short; see %(report)s",
            {**metrics.asDict(), "report": self.report(dataset).path},
        )
        return rows

    def summary(self, dataset: Dataset) -> DataFrame:
        """Aggregate this run's report into a single row of totals."""
        return self.report(dataset).read(self.run_id).agg(*_summary_columns(dataset))

    def refresh_all(
        self, tables: Tables, datasets: Iterable[Dataset] = DATASETS.values()
    ) -> DataFrame:
        """Refresh the datasets that this run has not yet published, and return a summary row for every dataset."""
        summaries = []
        for dataset in datasets:
            if self.snapshot(dataset).was_published_by(self.run_id):
                log.info(
                    "%s was already published by run %s", dataset.name, self.run_id
                )
                self.snapshot(dataset).expose()
            else:
                self.refresh(
                    dataset, tables[dataset.list_table], tables[dataset.response_table]
                )
            summaries.append(self.summary(dataset).drop("n_faulty"))
        return reduce(DataFrame.unionByName, summaries)

"""Helpers that control the partitioning and evaluation of expensive per-row work."""

import os
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from firmpulse.sources.filesystem import files_within_size_limit, input_files

ROWS_PER_TASK = 2**20


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a Spark size setting, such as ``10MB`` or ``-1``, in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores. Larger inputs are not shuffled."""
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_input_bytes = n_cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return (
        rows.repartition(n_cores)
        if len(input_files(rows)) < n_cores
        and files_within_size_limit(rows, max_input_bytes)
        else rows
    )


def repartition_for_row_count(
    rows: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` for a workload of about ``n_rows``, such as the row count after an explode.

    Adaptive query execution sizes tasks by input bytes and would coalesce that work into too few tasks.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, -(-n_rows // ROWS_PER_TASK)), *keys)


def prepare_for_python_udf(rows: DataFrame) -> DataFrame:
    """Apply :func:`ensure_parallelism` and make this library importable by Python UDFs.

    Executors normally have the library installed. Adding it to their ``PYTHONPATH`` supports running from a checkout.
    """
    executor_env = rows.sparkSession.sparkContext.environment
    python_paths = [
        *executor_env.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    executor_env["PYTHONPATH"] = os.pathsep.join(
        filter(None, dict.fromkeys(python_paths))
    )
    return ensure_parallelism(rows)


def evaluate_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column while preventing the optimizer from inlining its expression into later filters."""
    return rows.withColumn(name, explode(array(expression)))

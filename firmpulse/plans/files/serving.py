"""Export stored snapshots as JSON records for downstream systems."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from firmpulse.sources.snapshots import NOT_FOUND, PUBLISHED
from firmpulse.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_KEEP_NULLS = {"ignoreNullFields": "false"}


def with_json_record(df: DataFrame) -> DataFrame:
    """Add a ``record`` column with the row serialized as a JSON object, including ``null`` fields."""
    return df.withColumn("record", to_json(struct(*df.columns), _KEEP_NULLS))


def publish_json_lines(df: DataFrame, path: str) -> str:
    """Publish the rows as JSON Lines and return ``PUBLISHED``, or return ``NOT_FOUND`` if there are none."""
    if df.isEmpty():
        log.warning("Not found: no records for %s", path)
        return NOT_FOUND
    with VersionedFolder(df.sparkSession, path).commit("records") as version_path:
        df.write.options(**_KEEP_NULLS).json(version_path)
    return PUBLISHED

"""Snapshots: outputs that are fully overwritten on each run."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmpulse.sources.csv_files import CsvLayout, read_cells, write_csv
from firmpulse.sources.filesystem import Location
from firmpulse.sources.line_files import publish_files
from firmpulse.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

PUBLISHED = "published"
NOT_FOUND = "not_found"

_FILES_DIR = "files"
# Records which version the files in its directory belong to.
_VERSION_FILE = "_VERSION"


class SnapshotNotFound(LookupError):
    """Raised when no snapshot has been published at the path."""


class Snapshot:
    """A versioned directory of CSV files. Readers see either the old or the new version, never a mix.

    Any CSV reader can read the current version at ``path``. A new version is written and committed in the hidden
    sibling directory ``_versions``, then swapped with the current one, which is archived.
    """

    def __init__(self, spark: SparkSession, path: str, layout: CsvLayout):
        self.path = path.rstrip("/")
        self.layout = layout
        self._spark = spark
        parent, separator, name = self.path.rpartition("/")
        self._archive = Location(spark, f"{parent}{separator}_versions/{name}")
        self._versions = VersionedFolder(spark, self._archive.path)

    def overwrite(self, df: DataFrame, run_id: str = "run") -> None:
        with self._versions.commit(run_id) as path:
            write_csv(df, f"{path}/{_FILES_DIR}", self.layout)
            Location(self._spark, f"{path}/{_FILES_DIR}/{_VERSION_FILE}").write_text(
                path.rpartition("/")[2]
            )
        self.expose()

    def expose(self) -> None:
        """Promote the latest version to ``path`` if it is not already there, completing any interrupted overwrite."""
        latest_dir = Location(self._spark, self.current_path())
        live_dir = Location(self._spark, self.path)
        if latest_dir.path == live_dir.path:
            return
        if live_dir.exists(_VERSION_FILE):
            live_dir.move_to(
                self._archive / f"{(live_dir / _VERSION_FILE).read_text()}/{_FILES_DIR}"
            )
        elif live_dir.children():
            raise FileExistsError(f"{self.path} holds something other than a snapshot")
        elif live_dir.exists():
            live_dir.move_to(self._archive / f"empty_{uuid4().hex}")
        latest_dir.move_to(live_dir)

    def publish(self, df: DataFrame, run_id: str = "run") -> str:
        """Overwrite the snapshot and return ``PUBLISHED``. If ``df`` is empty, skip it and return ``NOT_FOUND``."""
        if df.isEmpty():
            log.warning(
                "Not found: no rows for %s, so the previous snapshot stays", self.path
            )
            return NOT_FOUND
        self.overwrite(df, run_id)
        return PUBLISHED

    def was_published_by(self, run_id: str) -> bool:
        return self._versions.newest(run_id) is not None

    def current_path(self, run_id: str | None = None) -> str:
        """Return the directory of the latest version, or of the version published by ``run_id``."""
        version = self._versions.newest(run_id)
        if version is None:
            raise SnapshotNotFound(self.path)
        files_dir = self._archive / f"{version.name}/{_FILES_DIR}"
        return files_dir.path if files_dir.exists() else self.path

    def read_cells(self, run_id: str | None = None) -> DataFrame:
        return read_cells(
            self._spark, self.current_path(run_id), self.layout, exact_header=True
        )

    def read(self, run_id: str | None = None) -> DataFrame:
        return self.read_cells(run_id).select(self.layout.values())

    def export(self, folder: str, file_name: str) -> None:
        """Export the latest version as a single named file, for consumers that cannot read part files."""
        publish_cells(self.read_cells(), self.layout, folder, file_name)


def publish_cells(
    cells: DataFrame, layout: CsvLayout, folder: str, file_name: str
) -> None:
    """Write ``cells`` as a single CSV file with a header, overwriting any existing file of that name."""
    name_col = lit(file_name).alias("file_name")
    header_df = cells.sparkSession.range(1).select(
        name_col, lit(layout.header).alias("line_text")
    )
    if publish_files(
        header_df, cells.select(name_col, layout.line().alias("line_text")), folder
    ):
        raise ValueError(f"Not a plain file name: {file_name!r}")

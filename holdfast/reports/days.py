"""Date-partitioned tables and folders that hold one result set per run date."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.files import Files
from holdfast.sources.table import VersionedTable


def overwrite_date_partition(
    table: VersionedTable, as_of: date, rows: DataFrame, **metadata
) -> DataFrame:
    """Overwrite the ``as_of_date`` partition for ``as_of`` with ``rows``, and return the stored rows."""
    partition_df = rows.select(F.lit(as_of).alias("as_of_date"), "*")
    return table.replace_partition(as_of.isoformat(), partition_df, **metadata).drop(
        "as_of_date"
    )


class ReportStore:
    """Reports of one format, in ``<output>/<date>/<file_format>/<run>``, with an index of each date's current reports.

    Each run writes to its own folder and commits the index table last, so readers never see partial output.
    """

    INDEXES = {"csv": "index", "pdf": "documents"}

    def __init__(self, spark: SparkSession, output: str, file_format: str):
        self._files = Files(spark, output)
        self._output = output.rstrip("/")
        self._form = file_format
        self.index = VersionedTable(
            spark, f"{self._output}/{self.INDEXES[file_format]}"
        )

    def new_set(self, as_of: date) -> str:
        """Return a new folder path for one run's reports. Folder names sort chronologically."""
        return self._files.new_folder(
            self._day_folder(as_of), f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-"
        )

    def switch_to(self, folder: str, as_of: date, manifest: DataFrame) -> DataFrame:
        """Publish ``folder`` as the date's current report set, and return its stored manifest.

        Earlier sets that this process wrote for the same date are deleted.
        """
        stored_manifest = overwrite_date_partition(
            self.index, as_of, manifest, **{as_of.isoformat(): folder}
        )
        self._files.discard_own(self._day_folder(as_of), [folder])
        return stored_manifest

    def replaced_sets(self) -> list[str]:
        """List folders written by other processes that the index no longer references, for a cleanup job to delete."""
        current = self.index.notes.items()
        return [
            stale
            for day, folder in current
            for stale in self._files.other_folders(self._day_folder(day), [folder])
        ]

    def _day_folder(self, day: date | str) -> str:
        return f"{self._output}/{day}/{self._form}"

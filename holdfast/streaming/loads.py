"""Continuous ingestion of CSV exports as they land in an inbox."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from holdfast.ingest.loading import load_exports, read_audit
from holdfast.sources.deliveries import delivery_time, find_exports
from holdfast.sources.files import Files
from holdfast.sources.lakehouse import Lakehouse
from holdfast.streaming.job import MicroBatch, StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class ContinuousLoad(StreamJob):
    """Validates and upserts each export, which must land atomically in the inbox. The result is the load audit.

    Headers vary between files and each file loads all-or-nothing, which a fixed-schema row stream cannot express.
    The stream therefore carries new file paths, and each micro-batch passes them to the batch loader.
    See ``find_exports`` for ``single_line``. If ``publish`` is set, the catalog is updated after each batch.
    """

    inputs = {"files": ["file_path"]}

    def __init__(
        self,
        lake: Lakehouse,
        inbox: str,
        folder: str,
        single_line: Collection[str] = (),
        publish: bool = False,
    ):
        super().__init__(lake.spark, folder)
        self.lake = lake
        self.inbox = inbox
        self.single_line = single_line
        self.publish = publish
        self._loaded_until: datetime | None = None

    def watch_inbox(self, max_files_per_trigger: int = 10_000) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        files = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
        ).load(self.inbox)
        return files.select("_metadata.file_path")

    def apply(self, batch: MicroBatch, files: DataFrame) -> None:
        new_paths = {unquote(urlsplit(row.file_path).path) for row in files.collect()}
        new_paths |= {path.rpartition("/")[0] for path in new_paths}
        # Rescan already processed deliveries only if one of them has a late-arriving file.
        delivery_times = [
            timestamp
            for path in new_paths
            for timestamp in map(delivery_time, path.split("/"))
            if timestamp
        ]
        since = self._loaded_until and min([self._loaded_until, *delivery_times])
        exports = find_exports(
            self.spark, self.inbox, single_line=self.single_line, since=since
        )
        fs = Files(self.spark, self.inbox)
        new_indices = [
            i
            for i, export in enumerate(exports)
            if unquote(urlsplit(fs.uri(export.path)).path) in new_paths
        ]
        if new_indices:
            # Include earlier exports in case the stream has not discovered them yet. Processed ones are skipped.
            load_exports(self.lake, exports[: new_indices[-1] + 1])
            self._loaded_until = max(delivery_times, default=self._loaded_until)
            if self.publish:
                self.lake.publish()

    def read(self) -> DataFrame:
        return read_audit(self.lake)

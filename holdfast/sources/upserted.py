"""A keyed merge-on-read table whose upsert cost scales with the number of changed rows, not the table size.

Each upsert stores its changes alongside the base snapshot, and reads resolve the latest row per key. Only updated
keys, which are few, take part in that join. ``fold`` compacts the changes into a new snapshot on demand.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from holdfast.operators.sifting import sift
from holdfast.sources.table import Commit, VersionedTable, parquet_relation

LATEST_ROWS_SQL = """
SELECT * EXCEPT (_load_no)
FROM (
    SELECT *, 0 AS _load_no FROM {{snapshot}} UNION ALL SELECT after.*, load_no FROM {{changes}} WHERE is_final
) stored
LEFT ANTI JOIN (SELECT `{key}`, load_no FROM {{changes}} WHERE is_update) updated
ON stored.`{key}` = updated.`{key}` AND stored._load_no < updated.load_no
"""


class UpsertedTable(VersionedTable):
    """A versioned table that merges uncompacted changes into its snapshot on read.

    Its notes store the primary ``key``, the ordered list of ``changes`` folders, and how many of those have been
    compacted (``folded``). Each change folder contains the output of ``compute_upsert_changes``, with a 1-based
    ``load_no`` and an ``is_update`` flag.
    """

    def read(
        self, partitions: Collection[str] | None = None, at: Commit | None = None
    ) -> DataFrame:
        commit = at or self.head
        snapshot_df = super().read(partitions, commit)
        change_folders = _uncompacted_changes(commit)
        if not change_folders:
            return snapshot_df
        key = commit.notes["key"]
        changes_df = self.spark.read.parquet(*change_folders)
        candidates_df, unchanged_df = sift(
            snapshot_df, changes_df.filter("is_update").select(key)
        )
        return self.spark.sql(
            LATEST_ROWS_SQL.format(key=key), snapshot=candidates_df, changes=changes_df
        ).unionByName(unchanged_df)

    def as_sql(self) -> str:
        head = self.head
        if not _uncompacted_changes(head):
            return super().as_sql()
        query = LATEST_ROWS_SQL.format(key=head.notes["key"])
        return query.format(
            snapshot=parquet_relation(head.folders()),
            changes=parquet_relation(_uncompacted_changes(head)),
        )

    def fold(self, **notes) -> int:
        """Compact pending changes into a new snapshot and return the number of upserts compacted."""
        head = self.head
        if _uncompacted_changes(head):
            self.replace(
                self.read(),
                **head.notes | notes | {"folded": len(head.notes["changes"])},
            )
        return len(_uncompacted_changes(head))

    def _needed(self, commit: Commit) -> set[str]:
        return super()._needed(commit).union(commit.notes.get("changes", ()))


def _uncompacted_changes(commit: Commit) -> list[str]:
    return commit.notes.get("changes", [])[commit.notes.get("folded", 0) :]

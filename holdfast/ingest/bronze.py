"""Bronze tables that track the files processed by their latest load and the resulting changes.

Load results are stored in the table's commit metadata until they are written to the audit table. Data and metadata
are therefore committed atomically, so a load restarted after an interruption applies each file exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ingest.validation import ValidationResult
from holdfast.operators.upsert import compute_upsert_changes
from holdfast.schemas import TableSpec
from holdfast.sources.deliveries import Export
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.literal import empty_table
from holdfast.sources.scratch import materialize


@dataclass(frozen=True)
class FileLoadResult:
    """Load result for one export file. ``table_rows`` is None until the load that processed the file completes."""

    file_id: int
    delivered_at: str
    message: str | None
    rows_loaded: int = 0
    inserted: int = 0
    updated: int = 0
    nulled_cells: int = 0
    table_rows: int | None = None

    @classmethod
    def of(
        cls, export: Export, verdict: ValidationResult, **counts: int
    ) -> FileLoadResult:
        rows_loaded = verdict.row_count if verdict.accepted else 0
        return cls(
            export.file_id,
            export.delivered_at.isoformat(),
            verdict.message,
            rows_loaded,
            **counts,
        )


class BronzeTable:
    """A raw table in the bronze layer. It is created empty if it does not exist."""

    def __init__(self, lake: Lakehouse, spec: TableSpec):
        self.spec = spec
        self.table = lake.bronze(spec)
        if not self.table.exists:
            self.table.replace(empty_table(lake.spark, spec.schema))

    @property
    def outcomes(self) -> list[FileLoadResult]:
        return [FileLoadResult(**entry) for entry in self.table.notes.get("files", ())]

    @property
    def loaded_version(self) -> int:
        """The table version at which ``outcomes`` were committed."""
        return self.table.notes.get("loaded_version", 0)

    @property
    def position(self) -> list[int]:
        """The offset for ``changes_since``: the last version written outside a load, and the load count."""
        head = self.table.head
        return [
            head.notes["origin"] if self._is_as_noted else head.version,
            len(head.notes.get("changes", ())),
        ]

    @property
    def row_count(self) -> int:
        """The row count from commit metadata, falling back to a full count if it is missing or stale."""
        return (
            self.table.read().count() if self._noted_rows is None else self._noted_rows
        )

    def changes_since(self, position: Sequence[int]) -> DataFrame | None:
        """Return the change records written by loads since ``position``, or None if there are none.

        Records are ``compute_upsert_changes`` rows plus ``delivered_at``, sequenced by ``load_no`` and ``step``.
        Raises ``LookupError`` if the table has since been modified outside a load.
        """
        base_version, load_offset = position
        if base_version != self.position[0]:
            raise LookupError(
                f"bronze table {self.spec.name} has since been changed by something other than a load"
            )
        folders = self.table.notes.get("changes", [])[load_offset:]
        return self.table.spark.read.parquet(*folders) if folders else None

    def reject(self, validations: Mapping[Export, ValidationResult]) -> None:
        """Record the files as rejected. Results of all completed loads must already be in the audit table."""
        rejected = [
            FileLoadResult.of(export, validation)
            for export, validation in validations.items()
        ]
        if rejected:
            self._record([*self._unfinished, *rejected], self._noted_rows)

    def upsert(
        self, validations: Mapping[Export, ValidationResult], records: DataFrame | None
    ) -> None:
        """Upsert the accepted files in order, in a single commit that writes only the changed rows."""
        loaded, folders = [], []
        if validations:
            folder = self.table.new_folder()
            changes = materialize(
                self._changes(list(validations), records), folder, compact=True
            )
            counts_by_step = {
                row.step: row.counts.asDict()
                for row in _change_counts(changes, self.spec).collect()
            }
            for step, (export, validation) in enumerate(validations.items(), 1):
                loaded.append(
                    FileLoadResult.of(
                        export, validation, **counts_by_step.get(step, {})
                    )
                )
            folders = [folder] if counts_by_step else []
        results = sorted(
            [*self._unfinished, *loaded],
            key=lambda result: (result.delivered_at, result.file_id),
        )
        if results:
            _, *row_counts = accumulate(
                (result.inserted for result in results), initial=self.row_count
            )
            self._record(
                [
                    replace(result, table_rows=n)
                    for result, n in zip(results, row_counts)
                ],
                row_counts[-1],
                folders,
            )

    def fold(self) -> int:
        """Compact loads into a new snapshot for faster reads and return their count. Existing offsets stay valid."""
        return self.table.fold(**self._continuity(self._noted_rows))

    @property
    def _is_as_noted(self) -> bool:
        """Whether the commit metadata is current, i.e. only loads and compactions have written to the table since."""
        head = self.table.head
        return head.notes.get("noted_version") == head.version

    @property
    def _noted_rows(self) -> int | None:
        return self.table.notes["row_count"] if self._is_as_noted else None

    @property
    def _unfinished(self) -> list[FileLoadResult]:
        return [result for result in self.outcomes if result.table_rows is None]

    def _changes(self, exports: Sequence[Export], records: DataFrame) -> DataFrame:
        file_ids = [export.file_id for export in exports]
        incoming = records.filter(F.col("file_id").isin(file_ids)).select(
            *self.spec.columns,
            F.col("delivered_at").alias("ingested_at"),
            F.array_position(F.lit(file_ids).cast("array<long>"), F.col("file_id"))
            .cast("int")
            .alias("step"),
        )
        changes = compute_upsert_changes(
            self.table.read(),
            incoming,
            self.spec.key,
            [export.columns for export in exports],
        )
        delivery_times = F.lit([export.delivered_at for export in exports])
        return changes.withColumns(
            {
                "delivered_at": F.element_at(delivery_times, F.col("step")),
                "load_no": F.lit(self.position[1] + 1),
                "is_update": F.isnotnull("before"),
            }
        )

    def _record(
        self,
        results: Sequence[FileLoadResult],
        row_count: int | None,
        folders: Sequence[str] = (),
    ) -> None:
        self.table.annotate(
            **self._continuity(row_count),
            loaded_version=self.table.head.version + 1,
            files=[asdict(result) for result in results],
            key=self.spec.key,
            changes=[*self.table.notes.get("changes", ()), *folders],
        )

    def _continuity(self, row_count: int | None) -> dict:
        return {
            "origin": self.position[0],
            "noted_version": self.table.head.version + 1,
            "row_count": row_count,
        }


def _change_counts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Count inserts, updates and nulled cells for each file that changed at least one row."""
    nulled_flags = [
        (F.isnotnull(f"before.{name}") & F.isnull(f"after.{name}")).cast("int")
        for name in spec.columns
    ]
    counts = F.struct(
        F.count_if(F.isnull("before")).alias("inserted"),
        F.count("before").alias("updated"),
        F.sum(sum(nulled_flags)).alias("nulled_cells"),
    )
    return changes.groupBy("step").agg(counts.alias("counts"))

"""Discover CSV exports in an inbox folder and read them as strings, matching columns by header name.

An inbox has one folder per delivery, named with its UTC timestamp and containing one export per table::

    inbox/20240331T190000Z/crm_accounts.csv
    inbox/20240331T190000Z/user_activity_events.17.csv

The number is an optional file id. An export is a single file or a folder of part files, each with a header.
Exports at the top level of the inbox form one delivery, timestamped with their latest modification time.
A top-level export is treated as new whenever its own size or modification time changes.
"""

from __future__ import annotations

import csv
import hashlib
import re
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from holdfast.functions.cells import missing_to_null
from holdfast.functions.text import text_array
from holdfast.operators.joins import union_all
from holdfast.schemas import (
    TIMESTAMP,
    LONG,
    SOURCE_TABLES,
    TEXT,
    TableSpec,
    build_schema,
)
from holdfast.sources.files import FileEntry, Files
from holdfast.sources.literal import empty_table

_FILE_ID_PATTERN = re.compile(r"\.(-?\d+)(?=\.[^.]+\Z)")
_DELIVERY_NAME_PATTERN = re.compile(r"\d{8}T\d{6}(\.\d{6})?Z")
_QUOTED_CELL_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"?'
# Embedded quotes are doubled. Without the second option, a NUL next to a quote is parsed as an escape and dropped.
_CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class Header(NamedTuple):
    names: tuple[str, ...]
    line_end: str


@dataclass(frozen=True)
class Export:
    """A delivered CSV export.

    Quoted fields may contain line breaks, so each part file is read by a single task. For sources known to have
    no embedded line breaks, ``multiline=False`` lets Spark split a large file across tasks.
    """

    spark: SparkSession = field(repr=False, compare=False)
    spec: TableSpec
    file_id: int
    delivered_at: datetime
    path: str
    multiline: bool = True
    table_no: int = 0

    @property
    def load_order(self) -> tuple[datetime, int, int]:
        return self.delivered_at, self.table_no, self.file_id

    @cached_property
    def parts(self) -> dict[Header, list[str]]:
        """The export's paths grouped by header. Usually all part files share the same header."""
        fs = Files(self.spark, self.path)
        paths = [entry.path for entry in fs.entries(self.path) if entry.size]
        parts: dict[Header, list[str]] = {}
        with ThreadPoolExecutor() as pool:
            for path, line in zip(paths, pool.map(fs.first_line, paths)):
                parts.setdefault(_parse_header(line), []).append(path)
        return (
            parts
            if len(parts) > 1
            else {next(iter(parts), _parse_header(b"")): [self.path]}
        )

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for header in self.parts for name in header.names)
        )

    @property
    def unknown_columns(self) -> list[str]:
        """Header names that cannot be loaded: not in the table schema, duplicated, or missing from some part files."""
        return [
            name
            for name in self.columns
            if name not in self.spec.columns
            or any(header.names.count(name) != 1 for header in self.parts)
        ]

    def raw_records(self) -> DataFrame:
        """Read the export with the ``read_records`` schema, without converting missing-value tokens to null."""
        return union_all(
            self._read(header, paths) for header, paths in self.parts.items()
        )

    def _read(self, header: Header, paths: list[str]) -> DataFrame:
        # Give unknown columns positional names, since Spark may reject their header names.
        unknown_columns = set(self.unknown_columns)
        fields = [
            f"_c{index}" if name in unknown_columns else name
            for index, name in enumerate(header.names)
        ]
        line_options = (
            {"multiLine": True, "lineSep": header.line_end} if self.multiline else {}
        )
        raw_df = self.spark.read.options(
            header=True,
            **_CSV_QUOTE_OPTIONS,
            **line_options,
            columnPruning=False,
            columnNameOfCorruptRecord="_ragged",
        ).csv(paths, build_schema(dict.fromkeys([*fields, "_ragged"], TEXT)))
        column_exprs = {
            name: f"`{fields[header.names.index(name)]}`" for name in header.names
        }
        # Spark pads short records with nulls but flags them as corrupt too, so count delimiters to find long ones.
        too_long = F.regexp_count(
            F.regexp_replace("ragged_text", _QUOTED_CELL_PATTERN, ""), F.lit(",")
        ) >= len(fields)
        return raw_df.selectExpr(
            f"{self.file_id}L AS file_id",
            f"TIMESTAMP '{self.delivered_at.isoformat()}' AS delivered_at",
            *(
                f"{column_exprs.get(name, 'string(NULL)')} AS `{name}`"
                for name in self.spec.columns
            ),
            f"array({', '.join(column_exprs.values())}) AS cells",
            # Spark disallows scanning only the corrupt record column, so add a no-op dependency on a data column.
            f"concat(_ragged, left(ifnull({fields[0]}, ''), 0)) AS ragged_text",
        ).withColumns(
            {
                "cells": F.map_from_arrays(text_array(column_exprs), "cells"),
                "ragged_text": F.when(too_long, F.col("ragged_text")),
            }
        )


def _parse_header(line: bytes) -> Header:
    text = line.decode("utf-8-sig", "replace")
    header_text = text.rstrip("\r\n")
    # The csv module rejects very long fields. No table has such a column name, so the file is rejected later anyway.
    names = (
        next(csv.reader([header_text]))
        if len(header_text) < csv.field_size_limit()
        else header_text.split(",")
    )
    return Header(tuple(names or [""]), text[len(header_text) :] or "\n")


def export_relative_path(spec: TableSpec, file_id: int, delivered_at: datetime) -> str:
    """Return an export's path relative to the inbox."""
    timestamp = delivered_at.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    stem, _, suffix = spec.file.rpartition(".")
    return f"{re.sub('[-:]', '', timestamp)}Z/{stem}.{file_id}.{suffix}"


def delivery_time(folder_name: str) -> datetime | None:
    return (
        datetime.fromisoformat(folder_name)
        if _DELIVERY_NAME_PATTERN.fullmatch(folder_name)
        else None
    )


def find_exports(
    spark: SparkSession,
    inbox: str,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    single_line: Collection[str] = (),
    since: datetime | None = None,
) -> list[Export]:
    """Return the inbox's exports for the given tables in load order, ignoring files with other names.

    ``single_line`` lists the tables with no embedded line breaks. Delivery folders older than ``since`` are skipped.
    """
    fs = Files(spark, inbox)
    specs_by_file = {spec.file: spec for spec in specs}

    def find_spec(entry: FileEntry) -> TableSpec | None:
        return specs_by_file.get(entry.name) or specs_by_file.get(
            _FILE_ID_PATTERN.sub("", entry.name)
        )

    def build_export(
        entry: FileEntry, delivered_at: datetime, fingerprint: object
    ) -> Export:
        spec = find_spec(entry)
        digest = hashlib.sha256(f"{entry.name} {fingerprint}".encode()).digest()
        file_id = (
            int.from_bytes(digest[:7])
            if entry.name == spec.file
            else int(_FILE_ID_PATTERN.search(entry.name)[1])
        )
        return Export(
            spark,
            spec,
            file_id,
            delivered_at,
            entry.path,
            spec.name not in single_line,
            specs.index(spec),
        )

    entries, exports = fs.entries(inbox), []
    for folder in entries:
        if (
            folder.is_folder
            and (delivered_at := delivery_time(folder.name))
            and delivered_at >= (since or delivered_at)
        ):
            export_entries = filter(find_spec, fs.entries(folder.path))
            exports += (
                build_export(entry, delivered_at, delivered_at.isoformat())
                for entry in export_entries
            )

    top_level = {entry: fs.entries(entry.path) for entry in filter(find_spec, entries)}
    latest_ms = max(
        (
            part.modified_ms
            for entry, parts in top_level.items()
            for part in parts or [entry]
        ),
        default=0,
    )
    for entry, parts in top_level.items():
        fingerprint = [(part.name, part.size, part.modified_ms) for part in parts]
        exports.append(
            build_export(
                entry,
                datetime.fromtimestamp(latest_ms / 1000, timezone.utc),
                fingerprint,
            )
        )

    if len({(export.spec.name, export.file_id) for export in exports}) < len(exports):
        raise ValueError(f"two exports of one table in {inbox} have the same file id")
    return sorted(exports, key=lambda export: export.load_order)


def read_records(
    spark: SparkSession, spec: TableSpec, exports: Iterable[Export]
) -> DataFrame:
    """Read and union the exports that belong to the given table.

    The result has ``file_id`` and ``delivered_at``; the table's columns as strings, null for missing-value tokens,
    absent fields and columns not in the header; ``cells``, a map from each header name to its raw value; and
    ``ragged_text``, the full raw record if it has more fields than the header.
    """
    export_dfs = [export.raw_records() for export in exports if export.spec is spec]
    if export_dfs:
        return union_all(export_dfs).withColumns(
            {name: missing_to_null(F.col(name)) for name in spec.columns}
        )
    column_types = {
        "file_id": LONG,
        "delivered_at": TIMESTAMP,
        **dict.fromkeys(spec.columns, TEXT),
    }
    return empty_table(
        spark,
        build_schema(
            {**column_types, "cells": MapType(TEXT, TEXT), "ragged_text": TEXT}
        ),
    )


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, quote_all: bool = False
) -> None:
    """Write CSV part files with headers to a new folder, doubling embedded quotes and preserving whitespace."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.csv(
        path,
        header=True,
        **_CSV_QUOTE_OPTIONS,
        lineSep="\n",
        quoteAll=quote_all,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return spark.read.csv(
        path, schema, header=True, **_CSV_QUOTE_OPTIONS, lineSep="\n", multiLine=True
    )

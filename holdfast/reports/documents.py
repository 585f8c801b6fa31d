"""Rendering of reports as PDF attachments.

Spark numbers and formats the lines and splits each report into volumes of bounded length. Each task renders one
volume at a time, so even the overall report and very large portfolios are distributed across the cluster.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.display import (
    currency_text,
    format_date,
    report_folder,
    report_name,
)
from holdfast.operators.joins import repartition_across_cores, union_all
from holdfast.operators.ranking import with_running_totals
from holdfast.reports import pdf
from holdfast.reports.days import ReportStore
from holdfast.reports.rows import manager_columns, owner_lines
from holdfast.reports.summaries import OVERALL, OWNER, level_boxes
from holdfast.scoring.gold import priority_order
from holdfast.sources.files import Files

# Pickle the rendering module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pdf)

LINES_PER_VOLUME = 2000

# Table layouts: column name -> (header, width in points).
_SCORE_LAYOUT = {
    "plan": ("Plano", 65),
    "mrr_text": ("MRR", 70),
    "churn_score": ("Score", 32),
    "risk_level": ("Risco", 36),
    "sinal_engajamento": ("Uso", 28),
    "sinal_suporte": ("Suporte", 38),
    "sinal_contrato": ("Contrato", 42),
    "sinal_crm": ("CRM", 28),
}
LAYOUTS = {
    OVERALL: {
        "risk_rank": ("#", 50),
        "company_name": ("Empresa", 235),
        "cs_owner": ("Responsável", 146),
        **_SCORE_LAYOUT,
    },
    OWNER: {
        "risk_rank": ("#", 50),
        "company_name": ("Empresa", 211),
        **_SCORE_LAYOUT,
        "actions": ("Ações", 170),
    },
}

_DOCUMENT_SCHEMA = (
    "scope string, cs_owner string, report_name string, volume_no bigint, volumes bigint, "
    "row_count bigint, page_count bigint, size_bytes bigint, unprintable_chars bigint, location string"
)


def _row_cells(scope: str) -> Column:
    return F.array(*(F.col(name).cast("string") for name in LAYOUTS[scope])).alias(
        "cells"
    )


def _build_covers(
    metrics: DataFrame, as_of: date, title: str, lines_per_volume: int
) -> DataFrame:
    """Build one cover row (``line_no`` 0) per report volume, holding the content shown above the table."""
    owner = F.col("cs_owner")
    report_date = F.lit(as_of)
    volume_count = F.greatest(F.ceil(F.col("accounts") / lines_per_volume), F.lit(1))
    scope_label = F.coalesce(
        F.concat(F.lit("Carteira de "), owner), F.lit("Resumo Geral")
    )
    summary = F.format_string(
        "%s | %s contas | %s em risco alto | %s em risco médio | MRR em risco: %s",
        *(
            format_date(report_date),
            "accounts",
            "n_alto",
            "n_medio",
            currency_text(F.col("mrr_risco")),
        ),
    )
    cover = F.struct(
        "scope",
        report_name(owner, report_date).alias("report_name"),
        report_folder(owner).alias("file_stem"),
        volume_count.alias("volumes"),
        F.concat_ws(" — ", F.lit(title), scope_label).alias("title"),
        summary.alias("headline"),
        level_boxes().alias("boxes"),
    )
    volume_no = F.explode(F.sequence(F.lit(1), volume_count)).alias("volume_no")
    return metrics.select(
        "cs_owner", volume_no, F.lit(0).alias("line_no"), cover.alias("cover")
    )


def render_documents(
    gold: DataFrame,
    metrics: DataFrame,
    output: str,
    as_of: date,
    title: str,
    lines_per_volume: int = LINES_PER_VOLUME,
) -> DataFrame:
    """Write every report as PDF files under ``output``, and index them in ``<output>/documents``, one row per volume.

    ``unprintable_chars`` counts the characters in a volume's title and lines that the standard fonts render as ``?``.
    File names are unique per task attempt, so a retried task cannot corrupt an indexed file.
    """
    store = ReportStore(gold.sparkSession, output, "pdf")
    files = Files(gold.sparkSession, output)
    folder = store.new_set(as_of)
    files.make_folder(folder)
    folder_uri = files.uri(folder).replace("s3a://", "s3://", 1)

    def write_volume(volume: pa.Table) -> pa.Table:
        cover_row, *lines = volume.sort_by("line_no").to_pylist()
        cover = cover_row["cover"]
        volume_no = cover_row["volume_no"]
        footer = f"{cover['report_name']} | volume {volume_no} de {cover['volumes']}"
        content, page_count = pdf.render_volume(
            cover, dict(LAYOUTS[cover["scope"]].values()), lines, footer
        )
        file_name = f"{cover['file_stem']}-{volume_no:05d}-{uuid4().hex[:8]}.pdf"
        file_system, path = FileSystem.from_uri(folder_uri)
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            stream.write(content)
        texts = [
            cover["title"],
            *(cell or "" for line in lines for cell in line["cells"]),
        ]
        return pa.table(
            {
                "scope": [cover["scope"]],
                "cs_owner": volume["cs_owner"][:1],
                "report_name": [cover["report_name"]],
                "volume_no": [volume_no],
                "volumes": [cover["volumes"]],
                "row_count": [len(lines)],
                "page_count": [page_count],
                "size_bytes": [len(content)],
                "unprintable_chars": [sum(map(pdf.unprintable, texts))],
                "location": [f"{folder}/{file_name}"],
            }
        )

    overall_df = with_running_totals(
        gold, priority_order(), {"line_no": F.lit(1)}
    ).select("line_no", *manager_columns())
    report_dfs = [
        owner_lines(gold).select(
            "cs_owner", "line_no", "risk_level", _row_cells(OWNER)
        ),
        overall_df.select("line_no", "risk_level", _row_cells(OVERALL)),
    ]
    volume_lines = union_all(report_dfs, fill=True).withColumn(
        "volume_no", F.ceil(F.col("line_no") / lines_per_volume)
    )
    with_covers = union_all(
        [volume_lines, _build_covers(metrics, as_of, title, lines_per_volume)],
        fill=True,
    )
    volume_key = ("cs_owner", "volume_no")
    manifest = (
        repartition_across_cores(with_covers, *volume_key)
        .groupBy(*volume_key)
        .applyInArrow(write_volume, _DOCUMENT_SCHEMA)
    )
    return store.switch_to(folder, as_of, manifest)

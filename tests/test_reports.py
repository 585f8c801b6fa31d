"""Tests for report files, PDF volumes and messages. All names and addresses are synthetic."""

import csv
import re
import zlib
from pathlib import Path

import pytest
from holdfast.reports.pdf import render_volume
from holdfast.reports.recipients import parse_recipient_directory
from holdfast.reports.summaries import compute_report_metrics
from holdfast.sources.table import VersionedTable
from tests.odd_rows import write_edge_case_snapshot
from tests.support import run_reference_sql, collect_tuples


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("owners"))


@pytest.fixture(scope="module")
def expected_lines(folder):
    """Return each report's ordered (account_id, risk_rank) pairs, keyed by owner (None for the overall report)."""
    query = "SELECT cs_owner, account_id, risk_rank FROM result ORDER BY risk_rank, mrr DESC NULLS FIRST, account_id"
    lines_by_owner = {None: []}
    for owner, *line in collect_tuples(run_reference_sql("gold_scores", folder, query)):
        for report_key in {None, owner}:
            lines_by_owner.setdefault(report_key, []).append(tuple(line))
    return lines_by_owner


def local(uri):
    return Path(uri.removeprefix("file:"))


def extract_page_texts(content):
    """Validate the PDF's xref table and return the (x position, text) pairs of each page."""
    xref_table = content[int(re.search(rb"startxref\n(\d+)\n%%EOF\n\Z", content)[1]) :]
    assert content.startswith(b"%PDF-") and xref_table.startswith(b"xref")
    for object_number, offset in enumerate(
        re.findall(rb"(\d{10}) 00000 n", xref_table), 1
    ):
        assert content[int(offset) :].startswith(b"%d 0 obj" % object_number)
    streams = re.finditer(rb"/Length (\d+) /Filter /FlateDecode >>\nstream\n", content)
    pages = [
        zlib.decompress(content[match.end() : match.end() + int(match[1])]).decode(
            "cp1252"
        )
        for match in streams
    ]
    return [re.findall(r"Tf ([\d.]+) [\d.]+ Td \((.*)\) Tj", page) for page in pages]


def test_long_cell_spans_pages_without_truncation():
    words = [f"w{i}" for i in range(900)]
    cover = {
        "title": "a (b) \\",
        "headline": "h",
        "boxes": [{"risk_level": "Alto", "accounts": 1, "mrr_text": "R$ 0"}],
    }
    content, page_count = render_volume(
        cover,
        {"Empresa": 100},
        [{"cells": [" ".join(words)], "risk_level": "Alto"}],
        "f",
    )
    pages = extract_page_texts(content)
    assert page_count == len(pages) > 3 and pages[0][0][1] == r"a \(b\) \\"
    assert all(("39.0", "Empresa") in page for page in pages)
    assert (
        re.findall(r"w\d+", " ".join(text for page in pages for _, text in page))
        == words
    )

"""Render one size-limited volume of a report as a PDF. Runs inside Spark tasks on preformatted text.

The standard PDF fonts need no embedding but only cover Western European characters; others render as ``?``.
"""

from __future__ import annotations

import textwrap
import zlib
from collections.abc import Mapping, Sequence
from itertools import accumulate, zip_longest

# Landscape A4, in points.
PAGE_WIDTH, PAGE_HEIGHT, MARGIN = 842, 595, 36
TEXT_WIDTH = PAGE_WIDTH - 2 * MARGIN
TABLE_FONT = 8
LINE_HEIGHT = 12
CHARACTER_WIDTH = 4.7
ROWS_KEPT_TOGETHER = 5

BLACK = "0 0 0"
WHITE = "1 1 1"
GREY = "0.4 0.4 0.4"
SLATE = "0.2 0.25 0.33"
LEVEL_FILL_COLOURS = {
    "Alto": "1 0.85 0.83",
    "Medio": "1 0.95 0.78",
    "Baixo": "0.87 0.95 0.87",
}


class PageCanvas:
    """Accumulates drawing commands per page and tracks the vertical position on the current page."""

    def __init__(self):
        self.pages: list[list[str]] = []
        self.add_page()

    def add_page(self) -> None:
        self.pages.append([])
        self.y = PAGE_HEIGHT - MARGIN

    def box(self, x: float, width: float, height: float, colour: str) -> None:
        self.pages[-1].append(
            f"{colour} rg {x:.1f} {self.y - height:.1f} {width:.1f} {height:.1f} re f"
        )

    def text(
        self,
        x: float,
        y_offset: float,
        text: str,
        size: int,
        colour: str = BLACK,
        bold: bool = False,
    ) -> None:
        self.pages[-1].append(
            _text_command(x, self.y - y_offset, text, size, colour, bold)
        )

    def to_pdf(self, footer: str) -> bytes:
        fonts = " ".join(
            f"/{name} << /Type /Font /Subtype /Type1 /BaseFont /{base_font} /Encoding /WinAnsiEncoding >>"
            for name, base_font in (("Plain", "Helvetica"), ("Bold", "Helvetica-Bold"))
        )
        page_refs = " ".join(f"{3 + 2 * index} 0 R" for index in range(len(self.pages)))
        objects = [
            b"<< /Type /Catalog /Pages 2 0 R >>",
            f"<< /Type /Pages /Kids [{page_refs}] /Count {len(self.pages)} /MediaBox [0 0 {PAGE_WIDTH} {PAGE_HEIGHT}]"
            f" /Resources << /Font << {fonts} >> >> >>".encode(),
        ]
        for page_number, commands in enumerate(self.pages, 1):
            footer_command = _text_command(
                MARGIN,
                MARGIN / 2,
                f"{footer} | página {page_number} de {len(self.pages)}",
                7,
                GREY,
            )
            content = zlib.compress(
                "\n".join([*commands, footer_command]).encode("cp1252", "replace")
            )
            objects.append(
                b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
            )
            objects.append(
                b"<< /Length %d /Filter /FlateDecode >>\nstream\n%s\nendstream"
                % (len(content), content)
            )
        parts = [
            b"%PDF-1.4\n",
            *(b"%d 0 obj\n%s\nendobj\n" % entry for entry in enumerate(objects, 1)),
        ]
        *offsets, xref_offset = accumulate(map(len, parts))
        parts.append(b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1))
        parts.extend(b"%010d 00000 n \n" % offset for offset in offsets)
        parts.append(
            b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
            % (len(objects) + 1, xref_offset)
        )
        return b"".join(parts)


def unprintable(text: str) -> int:
    """Count the non-whitespace characters that the standard fonts cannot render."""
    non_whitespace = "".join(text.split())
    return len(non_whitespace) - len(non_whitespace.encode("cp1252", "ignore"))


def _text_command(
    x: float, y: float, text: str, size: int, colour: str, bold: bool = False
) -> str:
    escaped = (
        " ".join(text.split())
        .replace("\\", "\\\\")
        .replace("(", "\\(")
        .replace(")", "\\)")
    )
    return f"BT {colour} rg /{'Bold' if bold else 'Plain'} {size} Tf {x:.1f} {y:.1f} Td ({escaped}) Tj ET"


def _wrap_cell(cell: str, width: int) -> list[str]:
    max_chars = int(width / CHARACTER_WIDTH)
    return [
        part
        for text in cell.splitlines()
        for part in (
            [text] if len(text) <= max_chars else textwrap.wrap(text, max_chars)
        )
    ]


def _draw_cover(canvas: PageCanvas, cover: Mapping) -> None:
    for line in textwrap.wrap(cover["title"], 75):
        canvas.text(MARGIN, 16, line, 16, SLATE, bold=True)
        canvas.y -= 22
    canvas.text(MARGIN, 10, cover["headline"], 10, GREY)
    canvas.y -= 22
    x_step = (TEXT_WIDTH + 10) / len(cover["boxes"])
    for index, box in enumerate(cover["boxes"]):
        left = MARGIN + index * x_step
        canvas.box(left, x_step - 10, 48, LEVEL_FILL_COLOURS[box["risk_level"]])
        canvas.text(
            left + 10,
            21,
            f"Risco {box['risk_level']}: {box['accounts']}",
            14,
            bold=True,
        )
        canvas.text(left + 10, 38, box["mrr_text"], 10)
    canvas.y -= 62


def render_volume(
    cover: Mapping, columns: Mapping[str, int], rows: Sequence[Mapping], footer: str
) -> tuple[bytes, int]:
    """Render the title, headline, risk level boxes and table, and return the PDF bytes and page count.

    ``columns`` maps headings to widths. Each row has ``cells`` and a ``risk_level``. Long cells wrap, and the
    table header repeats on every page.
    """
    canvas = PageCanvas()
    column_offsets = list(accumulate(columns.values(), initial=MARGIN + 3))

    def draw_row(
        texts: Sequence[str], background: str, colour: str = BLACK, bold: bool = False
    ) -> None:
        canvas.box(MARGIN, TEXT_WIDTH, LINE_HEIGHT, background)
        for left, text in zip(column_offsets, texts):
            if text:
                canvas.text(left, LINE_HEIGHT - 3, text, TABLE_FONT, colour, bold)
        canvas.y -= LINE_HEIGHT

    _draw_cover(canvas, cover)
    draw_row(list(columns), SLATE, WHITE, bold=True)
    for row in rows:
        wrapped_cells = [
            _wrap_cell(cell or "", width)
            for cell, width in zip(row["cells"], columns.values())
        ]
        canvas.y -= 1
        text_lines = list(zip_longest(*wrapped_cells, fillvalue=""))
        for index, texts in enumerate(text_lines):
            required_lines = 1 if index else min(len(text_lines), ROWS_KEPT_TOGETHER)
            if canvas.y - required_lines * LINE_HEIGHT < MARGIN:
                canvas.add_page()
                draw_row(list(columns), SLATE, WHITE, bold=True)
            draw_row(texts, LEVEL_FILL_COLOURS[row["risk_level"]])
    return canvas.to_pdf(footer), len(canvas.pages)

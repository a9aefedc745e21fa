"""Extract visible text from web pages, preserving layout. Rendering requires no shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.batches import Columns, annotate, as_bytes
from shelfrank.llm.columns import text_or_empty
from shelfrank.llm.html_layout import render_text
from shelfrank.llm.html_tree import parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace a `text` column containing the visible text of the `html` column.

    Blocks start new lines, and paragraphs, headings, lists and tables are separated by blank lines.
    List items get a bullet or number and are indented by depth; table cells are aligned in columns.
    Scripts, styles, titles, comments, closed dialogs and details, and content hidden by the
    `hidden` attribute or an inline style are omitted. Stylesheets are not applied.

    Malformed or truncated markup is repaired per the HTML standard, with no depth or length limit.
    A null or empty page yields an empty string. Pages are rendered independently, so duplicate rows
    get identical results. An empty DataFrame produces empty output.
    """
    return annotate(pages, [text_or_empty("html")], _render_pages, "text string")


def _render_pages(pages: pa.Array) -> Columns:
    return [
        [render_text(parse(page.decode(errors="replace"))) for page in as_bytes(pages)]
    ]

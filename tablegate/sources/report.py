"""Markdown and HTML reports for a single run."""

from collections.abc import Mapping, Sequence
from html import escape

from pyspark.sql import DataFrame, SparkSession

from tablegate.runtime.files import StoragePath
from tablegate.runtime.session import parallel_map

_GUIDANCE = "Critical failures block publication. Errors need a fix. Warnings are followed by trend."
_STYLE = "body{font-family:sans-serif}table{border-collapse:collapse}td,th{border:1px solid gray;padding:.3em .6em}"

Grid = Sequence[Sequence[str]]


def write_report(
    spark: SparkSession, path: str, title: str, sections: Mapping[str, DataFrame]
) -> None:
    """Write ``<path>.md`` and ``<path>.html``. ``sections`` maps headings to tables with at most one row per rule."""
    grids = parallel_map(
        spark, sections, lambda heading: _collect_grid(sections[heading])
    )
    markdown = [f"# {title}", _GUIDANCE]
    html = [
        f'<!doctype html><meta charset="utf-8"><title>{escape(title)}</title><style>{_STYLE}</style>'
    ]
    html += [f"<h1>{escape(title)}</h1>", f"<p>{_GUIDANCE}</p>"]
    for heading, grid in grids.items():
        has_rows = len(grid) > 1
        markdown += [
            f"## {heading}",
            _render_markdown_table(grid) if has_rows else "None.",
        ]
        html += [
            f"<h2>{escape(heading)}</h2>",
            _render_html_table(grid) if has_rows else "<p>None.</p>",
        ]
    StoragePath(spark, f"{path}.md").write_text("\n\n".join(markdown) + "\n")
    StoragePath(spark, f"{path}.html").write_text("\n".join(html) + "\n")


def _collect_grid(df: DataFrame) -> Grid:
    return [list(map(_escape_cell, row)) for row in (df.columns, *df.collect())]


def _escape_cell(value: object) -> str:
    """Escape HTML and replace line breaks with spaces, since result details can contain raw data."""
    return (
        "" if value is None else " ".join(escape(str(value), quote=False).splitlines())
    )


def _render_markdown_table(grid: Grid) -> str:
    header, *rows = grid
    lines = [header, ["---"] * len(header), *rows]
    return "\n".join(
        "| " + " | ".join(cell.replace("|", "&#124;") for cell in line) + " |"
        for line in lines
    )


def _render_html_table(grid: Grid) -> str:
    header, *rows = grid
    lines = ["".join(f"<th>{cell}</th>" for cell in header)]
    lines += ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    return "<table>\n" + "".join(f"<tr>{line}</tr>\n" for line in lines) + "</table>"

"""Text-line outputs: report lines written as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row of ``column`` to a new folder of text files."""
    lines.select(column).write.text(path)

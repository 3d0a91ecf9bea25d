"""Helpers for inspecting shuffles in a query plan by parsing ``explain`` output."""

import io
from contextlib import redirect_stdout


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle."""
    nodes = (
        node.splitlines() for node in get_plan_text(df).split("\n\n") if node.strip()
    )
    inputs = (lines[1] for lines in nodes if lines[0].endswith(") Exchange"))
    return [
        {column.partition("#")[0] for column in line.partition(": [")[2].split(", ")}
        for line in inputs
    ]

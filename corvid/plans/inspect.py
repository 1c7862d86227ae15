"""Plan inspection: the physical plan of a DataFrame as text, for reviews and tests."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame

#: Physical operators that mean rows are evaluated in Python, one by one or in Arrow batches.
PYTHON_EVALUATION = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

#: Physical operators that pair every row of one side with every row of the other.
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """What ``df.explain(mode)`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def python_evaluation(df: DataFrame) -> list[str]:
    """Python-evaluation operators present in the physical plan."""
    text = plan_text(df, "simple")
    return [op for op in PYTHON_EVALUATION if op in text]


def all_pairs_joins(df: DataFrame) -> list[str]:
    """Cartesian or nested-loop joins present in the physical plan."""
    text = plan_text(df, "simple")
    return [op for op in ALL_PAIRS if op in text]

"""A plan fence that keeps each computed column computed once.

Catalyst pushes filters below projections by substituting each column with
the expression that defines it. Through a chain of staged projections (text
to number, number to filled mean, mean to index, index to alert) that
substitution copies the whole chain into every use, and a single filter on
the alert grows the plan by orders of magnitude. Emitting the columns through
a generator (``inline`` of a one-element array of structs) stops the
substitution. Columns left outside the fence are ordinary columns: filters on
them still reach the scan, and they are not read where nobody uses them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame


def fence(df: DataFrame, outside: Collection[str] = ()) -> DataFrame:
    """The same rows and columns, with the expressions of all but ``outside`` hidden from the optimizer."""
    plain = [c for c in df.columns if c in outside]
    fenced = ", ".join(f"`{c}`" for c in df.columns if c not in outside)
    return df.selectExpr(*[f"`{c}`" for c in plain], f"inline(array(struct({fenced})))").select(*df.columns)

"""Arithmetic on array columns of known length.

Expressions are unrolled because Spark generates code for plain arithmetic but interprets
higher-order functions such as `zip_with` and `aggregate` element by element.
"""

import json
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(left: str, right: str, indices: Iterable[int]) -> Column:
    """Compute the dot product of two array columns over `indices`, summing left to right."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in indices) or "0D")


def vector(element_expr: Callable[[int], str], length: int) -> Column:
    """Build an array column whose element `i` is the SQL expression `element_expr(i)`."""
    return F.expr(f"array({', '.join(element_expr(i) for i in range(length))})")


def literal(value: list, sql_type: str) -> Column:
    """Build a large or nested literal as a single expression, regardless of element count."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def union_with_empty_arrays(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing array columns with `[]` and others with null.

    Spark takes quadratic time to write many consecutive null arrays to an Arrow batch.
    """
    array_types = {
        name: dtype
        for df in dfs
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    defaults = {
        name: F.array().cast(dtype).alias(name) for name, dtype in array_types.items()
    }
    aligned_dfs = [
        df.select("*", *(defaults[name] for name in defaults if name not in df.columns))
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )

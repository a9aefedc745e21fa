"""Dictionary encoding of ids and ratings as contiguous integer codes."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.numbering import with_row_number
from shelfrank.sources.scratch import materialize

ENTRIES_SCHEMA = "field string, value bigint, code bigint"
BY_VALUE = ("value",)
# Break ties by the value's string representation, matching StringIndexer.
BY_FREQUENCY = ("-n_rows", "string(value)")


class Dictionary:
    """An encoding dictionary backed by a stored table of `field`, `value` and `code`.

    The table has a row per distinct id, so it stays distributed, whereas MLlib's `StringIndexer`
    would collect it to the driver. Low-cardinality fields, such as the rating, are broadcast to
    avoid a shuffle.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of codes per field, which is the shape of the matrix that they index."""
        return dict(self.entries.groupBy("field").count().collect())

    def encode(self, df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
        """Add a code column per field, named by `code_columns`. Unknown values get a null code."""
        for field, code_col in code_columns.items():
            df = df.join(self._lookup(field, code_col), field, "left").select(
                *df.columns, code_col
            )
        return df

    def decode(self, df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
        """Add each field's original value, looked up from its code column. Inverse of `encode`."""
        for field, code_col in code_columns.items():
            df = df.join(self._lookup(field, code_col), code_col, "left").select(
                *df.columns, field
            )
        return df

    def new_entries(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Return entries for unseen values, continuing each field's codes in value order."""
        unseen_values = _count_values(df, fields).join(
            self.entries, ["field", "value"], "left_anti"
        )
        offset_cases = " ".join(
            f"WHEN '{field}' THEN {self.sizes.get(field, 0)}" for field in fields
        )
        shifted_code = F.expr(f"code + CASE field {offset_cases} END")
        return _assign_sequential_codes(unseen_values, BY_VALUE).withColumn(
            "code", shifted_code
        )

    def _lookup(self, field: str, code_col: str) -> DataFrame:
        lookup = self.entries.where(F.col("field") == field).selectExpr(
            f"value AS {field}", f"code AS {code_col}"
        )
        return broadcast_if_small(lookup, self.sizes.get(field, 0))


def assign_codes(
    df: DataFrame, fields: Sequence[str], order_by: Sequence[str] = BY_VALUE
) -> DataFrame:
    """Build dictionary entries with zero-based codes for each integer column, in the given order."""
    return _assign_sequential_codes(_count_values(df, fields), order_by)


def _count_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    values = df.unpivot([], list(fields), "field", "value").where("value IS NOT NULL")
    return values.groupBy("field", "value").agg(F.count("*").alias("n_rows"))


def _assign_sequential_codes(
    value_counts: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    numbered = with_row_number(
        materialize(value_counts), ["field"], order_by, "position"
    )
    return numbered.selectExpr("field", "value", "position - 1 AS code")

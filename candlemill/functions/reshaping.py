"""Spark generator expressions that expand one row into multiple rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, lit, sequence


def explode_range(count: int) -> Column:
    """Generate one row for each integer from 0 to `count` - 1."""
    return explode(sequence(lit(0), lit(count - 1)))


def stack_columns(columns: Iterable[str], name_col: str, value_col: str) -> Column:
    """Unpivot `columns` into one (`name_col`, `value_col`) row per column.

    Unlike `DataFrame.unpivot`, this preserves partitioning information, so a subsequent
    aggregation by series needs no extra shuffle.
    """
    structs = (
        f"struct('{column}' AS {name_col}, `{column}` AS {value_col})"
        for column in columns
    )
    return expr(f"inline(array({', '.join(structs)}))")

"""Helpers for working with several named columns at once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, inline, struct, when


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns, evaluating each expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed past it. Using a
    generator prevents this, as Catalyst cannot push a filter on a generated column below it.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(struct_col)))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, sorted by code point."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return array_compact(array(*names))

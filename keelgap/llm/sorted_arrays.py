"""Helpers for array columns sorted by a struct field."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def split_by(array: str, field: str) -> Column:
    """Split a non-empty, sorted array of structs into one array per value of ``field``."""
    group_starts = f"""
        filter(sequence(1, size({array})),
               i -> i = 1 OR {array}[i - 1].{field} != {array}[i - 2].{field})
    """
    # Bind the start positions to a lambda argument so they are evaluated once, not per element.
    return expr(
        f"""transform(array({group_starts}), firsts -> transform(firsts, (first, nth) ->
            slice({array}, first, coalesce(get(firsts, nth + 1), size({array}) + 1) - first)))[0]"""
    )

"""Column expressions for display labels and bucket labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, substring, when


def truncate(text: Column, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters, appending ``...`` if it was longer."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)


def first_match(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the first matching case's label, or ``otherwise``. Null conditions do not match."""
    return coalesce(
        *(when(condition, label) for label, condition in cases), lit(otherwise)
    )

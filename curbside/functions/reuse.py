"""Values that several expressions read but that are worked out once.

The optimizer copies a column into every expression that reads it, so parsing
that feeds many expressions would run once for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """``value`` as a generated column, which is never copied.  A select may hold one."""
    return F.explode(F.array(value))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` within one expression, however often ``use`` reads the value."""
    return F.get(F.transform(F.array(value), use), F.lit(0))

"""Expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``.

    Spark does not share a common subexpression inside higher-order
    functions, and the optimizer may inline a projected column back into a
    filter, so an expensive value (a tokenised text) used in several places of
    a lambda would be recomputed at every use. Passing it as the single
    element of an array to ``transform`` binds it to a lambda variable
    instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def explode_once(values: Column) -> Column:
    """Explode an array that is costly to make; a null or empty one gives one null, which the caller filters or joins away.

    For a plain ``explode``, the optimizer adds a filter on the array's size, which makes the array once more.
    """
    return F.explode_outer(values)

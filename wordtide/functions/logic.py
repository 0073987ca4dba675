"""Combine any number of boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], operands: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree; chaining thousands of conditions overflows the analyzer stack."""
    if len(operands) == 1:
        return operands[0]
    mid = len(operands) // 2
    return combine(
        _tree_reduce(combine, operands[:mid]), _tree_reduce(combine, operands[mid:])
    )

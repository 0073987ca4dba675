"""Translation of metadata limits into Spark filter predicates.

Strings are compared in lower case. Numbers are compared numerically, even against a string field.
Null matches `$ne` and no other operator. An array matches if any of its elements does.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from wordtide.errors import RequestError
from wordtide.functions.constants import typed_literal, evaluate
from wordtide.functions.logic import all_of, any_of
from wordtide.functions.text import DECIMAL, cast_if_matches
from wordtide.request import FieldLimit, Limits, Value

RANGE_OPERATORS = {
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}

# Prefix of every `$grep` pattern.
IGNORE_CASE = "(?i)"


def build_limit_predicate(limit: Limits | FieldLimit, schema: StructType) -> Column:
    """Build the limit's predicate for rows with this schema. A null result means no match."""
    if isinstance(limit, Limits):
        combine = all_of if limit.needs_all else any_of
        return combine(build_limit_predicate(child, schema) for child in limit.parts)
    data_type = schema[limit.field].dataType
    if isinstance(data_type, ArrayType) and limit.tests:
        return F.exists(
            limit.field,
            lambda value: value.isNotNull()
            & _build_value_predicate(value, data_type.elementType, limit),
        )
    return _build_value_predicate(F.col(limit.field), data_type, limit)


def validate_patterns(spark: SparkSession, limits: Iterable[FieldLimit]) -> None:
    """Raise `RequestError` for a `$grep` pattern that does not compile, before a task uses it."""
    conditions = [condition for limit in limits for condition in limit.tests]
    patterns = [
        str(value) for op, values in conditions if op == "$grep" for value in values
    ]
    if patterns:
        invalid_expr = F.filter(
            typed_literal(patterns, "array<string>"), is_invalid_pattern
        )
        if invalid_patterns := evaluate(spark, invalid_expr):
            raise RequestError(f"a $grep pattern is invalid: {invalid_patterns[0]}")


def is_invalid_pattern(pattern: Column) -> Column:
    """Return whether the pattern fails to compile as a Java regular expression."""
    arguments = (F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit(""))
    return F.try_reflect(*arguments).isNull()


def is_numeric_field(data_type: DataType) -> bool:
    """Return whether the type, or its element type for an array, is numeric."""
    value_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    return isinstance(value_type, NumericType)


def parse_number(text: Column) -> Column:
    """Parse a string such as ` 007` or `-12.5` as a double; invalid input like `12a` gives null."""
    return cast_if_matches(F.trim(text), DECIMAL, "double")


def _build_value_predicate(
    value: Column, data_type: DataType, limit: FieldLimit
) -> Column:
    return all_of(
        _build_operator_predicate(value, data_type, *condition)
        for condition in limit.tests
    )


def _build_operator_predicate(
    value: Column, data_type: DataType, op: str, operands: Sequence[Value]
) -> Column:
    if op == "$grep":
        return any_of(
            value.cast("string").rlike(f"{IGNORE_CASE}{pattern}")
            for pattern in operands
        )
    coerced = _coerce_for_comparison(value, data_type, operands)
    if op in RANGE_OPERATORS:
        return any_of(
            RANGE_OPERATORS[op](lhs, rhs)
            for lhs, rhs_values in coerced
            for rhs in rhs_values
        )
    equals_any = any_of(lhs.isin(rhs_values) for lhs, rhs_values in coerced)
    return equals_any if op == "$eq" else ~equals_any.eqNullSafe(True)


def _coerce_for_comparison(
    value: Column, data_type: DataType, operands: Sequence[Value]
) -> list[tuple[Column, list[Column]]]:
    """Return a coerced `(value, operands)` pair for each comparison type that is needed."""
    texts = [F.lit(operand) for operand in operands if isinstance(operand, str)]
    numbers = [F.lit(operand) for operand in operands if not isinstance(operand, str)]
    if is_numeric_field(data_type):
        return [(value, numbers + [parse_number(text) for text in texts])]
    text = value.cast("string")
    text_pairs = (
        [(F.lower(text), [F.lower(operand) for operand in texts])] if texts else []
    )
    return text_pairs + ([(parse_number(text), numbers)] if numbers else [])

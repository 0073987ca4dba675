"""Convert between Python values and literal columns."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested, possibly empty Python value to a single typed literal.

    `F.lit` would make one JVM call per element, and does not support mappings.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate(spark: SparkSession, expression: Column) -> Any:
    """Evaluate an expression that references no table, without launching a Spark job."""
    return spark.sql("VALUES (1)").select(expression).first()[0]

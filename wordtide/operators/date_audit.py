"""Profile a catalog's date formats, to choose a field's `formats` or `free_form` before a build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.dates import parse_date
from wordtide.functions.free_dates import DATE_ORDERS, parse_date_candidates
from wordtide.operators.columns import with_computed


def audit_dates(records: DataFrame, date_col: Column | str) -> DataFrame:
    """Group trimmed dates by `shape`, a pattern with each digit masked as `9` and each word as `a`.

    Each row has its minimum string as an `example`, and these record counts, including duplicates:

        n_records       all records
        n_usual         parseable with the default formats
        n_free_form     parseable with `free_form`
        n_month_first   parseable only with the month before the day
        n_day_first     parseable only with the day before the month
        n_ambiguous     parsed to different dates depending on that order

    Unambiguous dates show which order a data source uses. Null dates have a null shape.
    Records are pre-aggregated by date string, so each distinct string is parsed once.
    """
    counts_df = records.groupBy(F.trim(date_col).alias("text")).agg(
        F.count("*").alias("n")
    )
    parsed_df = with_computed(
        counts_df, usual=parse_date("text"), readings=parse_date_candidates("text")
    )
    month_first, day_first = (F.col("readings")[order] for order in DATE_ORDERS)
    conditions = {
        "n_records": F.lit(True),
        "n_usual": F.isnotnull("usual"),
        "n_free_form": month_first.isNotNull() | day_first.isNotNull(),
        "n_month_first": month_first.isNotNull() & day_first.isNull(),
        "n_day_first": month_first.isNull() & day_first.isNotNull(),
        "n_ambiguous": month_first != day_first,
    }
    aggs = [
        F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "a"), "[0-9]", "9")
    return parsed_df.groupBy(pattern.alias("shape")).agg(
        F.min("text").alias("example"), *aggs
    )

"""Write count results as JSON objects nested by group, the format that chart clients read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.columns import with_positional_names
from wordtide.operators.ranking import with_row_numbers_per_group

ROWS_PER_LINE = 100_000


def nest_result(result: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per value of the first group column, with the rest nested in `result_json`.

    Each remaining group column adds a level of keys in ascending order, with null last as `"null"`.
    A leaf is an array of the non-group columns. Without group columns, the result is a single row
    containing that array.

    Each output row collects all result rows for its key, so the remaining group columns must have
    low cardinality (e.g. years). `write_result_json` has no such limit.
    """
    nested = _build_json_leaves(result, group_cols)
    for depth in range(len(group_cols) - 1, 0, -1):
        key = F.col(group_cols[depth])
        members = F.collect_list(
            F.struct(key.isNull(), key, _to_json_member(key).alias("_text"))
        )
        json_object = F.format_string(
            "{%s}", F.array_join(F.sort_array(members)["_text"], ",")
        )
        nested = nested.groupBy(*group_cols[:depth]).agg(
            json_object.alias("result_json")
        )
    return nested


def write_nested(nested: DataFrame, folder: str) -> None:
    """Write the output of `nest_result` to a new folder, one `{"<key>": ...}` line per row."""
    *key_cols, _ = nested.columns
    line = (
        F.format_string("{%s}", _to_json_member(F.col(key_cols[0])))
        if key_cols
        else F.col("result_json")
    )
    nested.select(line).write.text(folder)


def write_result_json(
    result: DataFrame,
    group_cols: Sequence[str],
    folder: str,
    rows_per_line: int = ROWS_PER_LINE,
) -> None:
    """Write a result of any size to a new folder, one JSON object per first group column value.

    Each object is written on one line. An object with more than `rows_per_line` result rows is
    split across consecutive lines, possibly continuing in the next file in name order, so that no
    task has to hold all of it in memory.
    """
    if rows_per_line < 1:
        raise ValueError("rows_per_line must be at least 1")
    positional_df = with_positional_names(result)
    key_cols = [
        positional_df.columns[result.columns.index(name)] for name in group_cols
    ]
    leaves = _build_json_leaves(positional_df, key_cols)
    if len(key_cols) < 2:
        write_nested(leaves, folder)
    else:
        _build_chunked_lines(leaves, key_cols, rows_per_line).write.text(folder)


def _build_json_leaves(result: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    measures = [
        _to_json_value(F.col(name)) for name in result.columns if name not in group_cols
    ]
    leaf = F.format_string("[%s]", F.concat_ws(",", *measures))
    return result.select(*group_cols, leaf.alias("result_json"))


def _build_chunked_lines(
    leaves: DataFrame, group_cols: Sequence[str], rows_per_line: int
) -> DataFrame:
    """Serialize the leaves into lines of at most `rows_per_line` rows.

    Each row emits its leaf plus the JSON text up to the next leaf, so a line can end after any row.
    """
    sort_cols = [F.asc_nulls_last(name) for name in group_cols[1:]]
    row_number = F.col("place")
    keyed = leaves.withColumn("outer", F.struct(group_cols[0]))
    numbered = with_row_numbers_per_group(keyed, "outer", sort_cols, "place")
    next_rows = numbered.select(
        "outer", (row_number - 1).alias("place"), F.struct(*group_cols).alias("next")
    )
    prefix = F.when(
        row_number == 1,
        F.concat(F.lit("{"), _path([F.col(name) for name in group_cols])),
    )
    fragment = F.concat_ws(
        "", prefix, "result_json", _json_transition_to_next_row(group_cols)
    ).alias("text")
    line = F.array_join(
        F.sort_array(F.collect_list(F.struct(row_number, fragment)))["text"], ""
    )
    return (
        numbered.join(next_rows, ["outer", "place"], "left")
        .groupBy("outer", F.floor((row_number - 1) / rows_per_line).alias("line_no"))
        .agg(line.alias("line"))
        .orderBy("outer", "line_no")
        .select("line")
    )


def _json_transition_to_next_row(group_cols: Sequence[str]) -> Column:
    """Build the JSON text that closes the objects ending at this row and opens those for `next`."""
    next_keys = [F.col("next")[name] for name in group_cols]
    transition = F.when(F.isnull("next"), "}" * len(group_cols))
    for depth in range(1, len(group_cols) - 1):
        separator = F.concat(
            F.lit("}" * (len(group_cols) - 1 - depth) + ","), _path(next_keys[depth:])
        )
        transition = transition.when(
            ~next_keys[depth].eqNullSafe(F.col(group_cols[depth])), separator
        )
    return transition.otherwise(F.concat(F.lit(","), _path(next_keys[-1:])))


def _to_json_value(value: Column) -> Column:
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]\z", 1)


def _path(keys: Sequence[Column]) -> Column:
    """Build the JSON prefix for nested keys, e.g. `"a":{"b":{"c":` for three keys."""
    json_keys = (
        _to_json_value(F.coalesce(key.cast("string"), F.lit("null"))) for key in keys
    )
    return F.concat(F.concat_ws(":{", *json_keys), F.lit(":"))


def _to_json_member(key: Column) -> Column:
    return F.concat(_path([key]), "result_json")

"""Detect where the table starts in an exported CSV file and whether it has a header.

Each column is profiled over the whole file by value shape (text, number, date and so on). Leading records that do not
match the profile and look like padded titles are treated as a preamble. The next record is a header if its values are
plausible column names and differ from the rest of their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    exists,
    forall,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from canteiro.operators.skew import join_salted
from canteiro.scratch import materialize

# Value shapes and their patterns, matched in this order. Shapes from _NUMBER onward are treated as numeric.
_EMPTY, _WORDS, _MIXED, _NUMBER, _ID, _DATE, _AMOUNT = range(7)
_SHAPE_PATTERNS = {
    _WORDS: r"\D*",
    _NUMBER: r"\s*\d{1,7}\s*",
    _ID: r"\s*\d+\s*",
    _DATE: r"\s*\d+[-/]\d+[-/]\d[\d\sT:.]*",
    _AMOUNT: r"\s*[-+]?\d[\d\s.,:/-]*",
}

# Minimum fraction of records that must have a shape for it to be common in a column.
_COMMON_SHAPE_THRESHOLD = 0.25


def width_score() -> Column:
    """Score a ``width`` by its number of ``lines``. Width 1 is penalized because any text parses as one column."""
    return when(col("width") > 1, col("lines")).when(
        col("width") == 1, col("lines") / 4
    )


def infer_layouts(records: DataFrame, key: str) -> DataFrame:
    """Infer ``preamble_records``, ``has_header``, ``header`` and ``ambiguous`` for each file with non-null ``cells``.

    A file is ambiguous if its first record is a plausible header but is indistinguishable from the other records.
    That record is then treated as data, unless it is the only one.
    """
    parsed = records.filter(col("cells").isNotNull()).select(
        key, "record_no", "cells", size("cells").alias("width")
    )
    profiled = join_salted(
        parsed,
        materialize(_profile_columns(parsed, key), "profiles"),
        [key, "width"],
        "inner",
    )
    classified = profiled.withColumn("shapes", transform("cells", _classify_cell_shape))
    flagged = classified.withColumns(
        {
            "names": _is_header_candidate(),
            "over_figures": _any_cell_matches(_is_text_in_numeric_column),
        }
    )
    candidate = struct(
        _is_title(),
        "record_no",
        "cells",
        "names",
        "over_figures",
        _any_cell_matches(_is_outlier).alias("odd"),
    )
    first_records = flagged.groupBy(key, "width").agg(F.min(candidate).alias("first"))

    first = col("first")
    is_later = col("record_no") > first["record_no"]
    has_repeat = is_later & array_contains(
        zip_with("cells", first["cells"], lambda x, y: x.eqNullSafe(y)), True
    )
    files = (
        join_salted(
            parsed, materialize(first_records, "openings"), [key, "width"], "inner"
        )
        .groupBy(key)
        .agg(
            F.first(first).alias("first"),
            bool_or(is_later).alias("goes_on"),
            bool_or(has_repeat).alias("recurs"),
        )
    )
    is_possible_header = first["names"] & ~col("recurs")
    is_definite_header = (first["names"] & first["over_figures"]) | (
        is_possible_header & first["odd"]
    )
    has_header = is_definite_header | (is_possible_header & ~col("goes_on"))
    default_names = transform(
        first["cells"], lambda _, index: concat(lit("column"), index)
    )
    return files.select(
        key,
        (first["record_no"] - 1).alias("preamble_records"),
        has_header.alias("has_header"),
        when(has_header, first["cells"]).otherwise(default_names).alias("header"),
        (is_possible_header & ~is_definite_header).alias("ambiguous"),
    )


def _classify_cell_shape(cell: Column) -> Column:
    shape = when(cell.isNull(), _EMPTY)
    for shape_id, pattern in _SHAPE_PATTERNS.items():
        shape = shape.when(cell.rlike(rf"\A{pattern}\z"), shape_id)
    return shape.otherwise(_MIXED)


def _profile_columns(records: DataFrame, key: str) -> DataFrame:
    """Return each file's dominant ``width``, the number of ``lines`` of that width, and their ``columns`` stats."""
    cells = records.select(key, "width", posexplode("cells").alias("place", "cell"))
    column_stats = (
        cells.withColumn("shape", _classify_cell_shape(col("cell")))
        .groupBy(key, "width", "place")
        .agg(
            count("*").alias("lines"),
            count("cell").alias("filled"),
            count_if(col("shape") >= _NUMBER).alias("figures"),
            approx_count_distinct("cell", 0.1).alias("distinct"),
            array(
                *(count_if(col("shape") == shape) for shape in range(_AMOUNT + 1))
            ).alias("by_shape"),
        )
    )
    sorted_stats = sort_array(
        collect_list(struct("place", "filled", "figures", "distinct", "by_shape"))
    )
    profiles = column_stats.groupBy(key, "width", "lines").agg(
        sorted_stats.alias("columns")
    )
    best_profile = max_by(
        struct("width", "lines", "columns"), struct(width_score(), "width")
    )
    return profiles.groupBy(key).agg(best_profile.alias("table")).select(key, "table.*")


def _count_matching_cells(predicate: Callable[[Column, Column], Column]) -> Column:
    """Count the cells in a record that satisfy ``predicate``, which takes a cell's shape and its column profile."""
    return size(
        F.filter(zip_with("shapes", "columns", predicate), lambda matched: matched)
    )


def _any_cell_matches(predicate: Callable[[Column, Column], Column]) -> Column:
    return _count_matching_cells(predicate) > 0


def _is_common_shape(shape: Column, column: Column) -> Column:
    return column["by_shape"][shape] >= _COMMON_SHAPE_THRESHOLD * col("lines")


def _is_text_in_numeric_column(shape: Column, column: Column) -> Column:
    is_numeric_column = 3 * column["figures"] > greatest(
        column["filled"], col("lines") / 2
    )
    return shape.isin(_WORDS, _MIXED) & is_numeric_column


def _is_outlier(shape: Column, column: Column) -> Column:
    """Check whether the cell's shape is unique in its column or the column has low cardinality."""
    is_low_cardinality = 3 * column["distinct"] <= 2 * column["filled"]
    return (column["filled"] > 2) & (
        (column["by_shape"][shape] == 1) | is_low_cardinality
    )


def _is_header_candidate() -> Column:
    """Check whether a record holds distinct text values, optionally alongside small numbers such as years.

    Only the first cell may be empty, and the record must not be a comment.
    """
    is_populated = forall(
        F.slice("shapes", 2, col("width")), lambda shape: shape != _EMPTY
    )
    is_textual = exists("shapes", lambda shape: shape.isin(_WORDS, _MIXED)) & (
        array_max("shapes") <= _NUMBER
    )
    is_comment = coalesce(get("cells", 0).startswith("# "), lit(False))
    return (
        is_populated
        & is_textual
        & ~is_comment
        & (size(array_distinct("cells")) == col("width"))
    )


def _is_title() -> Column:
    """Check whether a record is a title row.

    A title deviates from the column profiles and is padded with empty fields, contains a date, or is a phrase above a
    single column.
    """
    width = col("width")
    num_uncommon = _count_matching_cells(
        lambda shape, column: ~_is_common_shape(shape, column)
    )
    has_numeric = _any_cell_matches(
        lambda shape, column: (shape >= _NUMBER)
        & (shape != _DATE)
        & _is_common_shape(shape, column)
    )
    single_cell = (width > 2) & (array_max(F.slice("shapes", 2, width)) == _EMPTY)
    outlier_date = _any_cell_matches(
        lambda shape, column: (shape == _DATE) & ~_is_common_shape(shape, column)
    )
    deviates = (2 * num_uncommon > width) | (
        ~has_numeric & ((2 * num_uncommon == width) | single_cell | outlier_date)
    )
    has_padding_or_date = (element_at("shapes", -1) == _EMPTY) | array_contains(
        "shapes", _DATE
    )
    is_single_word_name = col("names") & ~get("cells", 0).contains(" ")
    is_single_column_title = ~is_single_word_name & (
        col("over_figures") | (num_uncommon == 1)
    )
    return when(width == 1, is_single_column_title).otherwise(
        deviates & has_padding_or_date
    )

"""Parse and validate uploaded CSV files, each with its own header, stored in a single table of lines.

An upload is matched to a layout by its column names and is accepted or rejected as a whole. Lines are joined
to their header and validation result by upload and slice, so a large file is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    floor,
    get,
    lit,
    pmod,
    size,
    struct,
    transform,
    trim,
    when,
)

from txnrisk.columns import FEATURES_COLUMN, INPUT_NAMES, LABEL_NAME, RAW_NAMES
from txnrisk.functions.numbers import only_finite
from txnrisk.functions.text import csv_fields, has_unclosed_quote, parse_decimal
from txnrisk.operators.relational import with_columns_computed_once
from txnrisk.operators.scaling import MISSING_SCALER_MESSAGE, Scaler, model_inputs

PROCESSED_FORMAT = "processed_32_features"
RAW_FORMAT = "raw_30_features_scaled"

LINES_PER_RUN = 1024
MAX_SLICES = 1 << 16

_SLICE_KEYS = ["upload_id", "slice_no"]


def _to_actual_class(label: Column) -> Column:
    return when(label == 0, 0).when(label == 1, 1).alias("actual_class")


def _detect_layouts(lines_df: DataFrame) -> DataFrame:
    """Return one row per slice with the layout detected from its upload's header, the first non-empty line."""
    first_line = F.min(when(col("line_text") != "", struct("line_no", "line_text")))
    headers_df = (
        lines_df.groupBy(*_SLICE_KEYS)
        .agg(first_line.alias("header"))
        .withColumn("header", F.min("header").over(Window.partitionBy("upload_id")))
    )
    headers_df = with_columns_computed_once(
        headers_df, names=csv_fields(coalesce("header.line_text", lit("")))
    )
    header_names = col("names")
    processed_names = lit(list(INPUT_NAMES))
    raw_names = lit(list(RAW_NAMES))
    missing_processed = array_except(processed_names, header_names)
    missing_raw = array_except(raw_names, header_names)

    def select_by_layout(if_processed: Column | str, if_raw: Column | str) -> Column:
        return when(size(missing_processed) == 0, if_processed).when(
            size(missing_raw) == 0, if_raw
        )

    def get_field_index(name: Column) -> Column:
        return array_position(header_names, name).cast("int") - 1

    return headers_df.select(
        *_SLICE_KEYS,
        col("header.line_no").alias("header_no"),
        select_by_layout(PROCESSED_FORMAT, RAW_FORMAT).alias("detected_format"),
        array_join(missing_processed, ",").alias("missing_processed"),
        array_join(missing_raw, ",").alias("missing_raw"),
        size(header_names).alias("field_count"),
        transform(select_by_layout(processed_names, raw_names), get_field_index).alias(
            "positions"
        ),
        get_field_index(lit(LABEL_NAME)).alias("label_position"),
    )


def parse_lines(upload_lines_df: DataFrame) -> DataFrame:
    """Parse each line into the ``values`` its upload's layout requires, adding the layout, ``is_data`` and ``is_bad``."""
    slice_no = pmod(floor(col("line_no") / LINES_PER_RUN), lit(MAX_SLICES))
    lines_df = upload_lines_df.withColumn("slice_no", slice_no)
    text, fields = col("line_text"), col("fields")

    def parse_numeric_field(index: Column) -> Column:
        return parse_decimal(trim(get(fields, index)))

    parsed_df = with_columns_computed_once(
        lines_df.join(_detect_layouts(lines_df), _SLICE_KEYS), fields=csv_fields(text)
    )
    parsed_df = with_columns_computed_once(
        parsed_df,
        values=transform("positions", parse_numeric_field),
        label=parse_numeric_field(col("label_position")),
    )
    is_data = (text != "") & (col("line_no") != col("header_no"))
    is_malformed = (
        (size(fields) != col("field_count"))
        | ~only_finite(col("values"))
        | has_unclosed_quote(text)
    )
    return parsed_df.select(
        *_SLICE_KEYS,
        "line_no",
        "detected_format",
        "missing_processed",
        "missing_raw",
        "values",
        _to_actual_class(col("label")),
        is_data.alias("is_data"),
        (is_data & col("detected_format").isNotNull() & is_malformed).alias("is_bad"),
    )


def build_validation_results(parsed_df: DataFrame) -> DataFrame:
    """Return one row per upload with its layout or missing columns, its line counts, and an ``accepted`` flag."""
    has_format = col("detected_format").isNotNull()
    data_line_count = count_if("is_data")
    bad_line_count = count_if("is_bad")
    return parsed_df.groupBy(
        "upload_id", "detected_format", "missing_processed", "missing_raw"
    ).agg(
        data_line_count.alias("data_lines"),
        when(has_format, bad_line_count).alias("bad_lines"),
        (has_format & (data_line_count > 0) & (bad_line_count == 0)).alias("accepted"),
    )


def extract_accepted_rows(parsed_df: DataFrame, scaler: Scaler | None) -> DataFrame:
    """Return the data lines of accepted uploads as feature vectors. ``parsed_df`` is scanned twice."""
    data_lines_df = parsed_df.filter(
        col("is_data") & col("detected_format").isNotNull()
    )
    accepted_slices_df = (
        data_lines_df.groupBy(*_SLICE_KEYS)
        .agg(F.max("is_bad").alias("spoiled"))
        .withColumn("spoiled", F.max("spoiled").over(Window.partitionBy("upload_id")))
        .filter(~col("spoiled"))
    )
    features = model_inputs("values", col("detected_format") == RAW_FORMAT, scaler)
    return data_lines_df.join(accepted_slices_df, _SLICE_KEYS, "left_semi").select(
        "upload_id",
        "line_no",
        "detected_format",
        features.alias(FEATURES_COLUMN),
        "actual_class",
    )


def prepare_frame(
    df: DataFrame,
    scaler: Scaler | None,
    passthrough_cols: Sequence[str] = (),
    layout: str | None = None,
) -> DataFrame:
    """Convert a DataFrame with CSV header names into ``detected_format``, ``features`` and ``actual_class``.

    The processed layout takes precedence if both match, so pass ``layout`` for unscaled data that has Hour and Day.
    Non-numeric values become null.
    """
    layouts = {PROCESSED_FORMAT: INPUT_NAMES, RAW_FORMAT: RAW_NAMES}
    missing_by_layout = {
        name: [column for column in layouts[name] if column not in df.columns]
        for name in ([layout] if layout else layouts)
    }
    detected_layout = next(
        (name for name, missing_cols in missing_by_layout.items() if not missing_cols),
        None,
    )
    if detected_layout is None:
        raise ValueError(f"The columns fit no layout; missing are {missing_by_layout}")
    if detected_layout == RAW_FORMAT and scaler is None:
        raise ValueError(MISSING_SCALER_MESSAGE)
    features = (
        scaler.inputs_from_columns(RAW_NAMES)
        if detected_layout == RAW_FORMAT
        else array(*INPUT_NAMES)
    )
    label = (
        col(LABEL_NAME).try_cast("double") if LABEL_NAME in df.columns else lit(None)
    )
    return df.withColumns(
        {name: col(name).try_cast("double") for name in layouts[detected_layout]}
    ).select(
        *passthrough_cols,
        lit(detected_layout).alias("detected_format"),
        features.alias(FEATURES_COLUMN),
        _to_actual_class(label),
    )

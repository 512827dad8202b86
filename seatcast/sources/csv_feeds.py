"""Strict parsing and validation of CSV exports with header rows.

Spark's CSV reader maps fields by position and cannot report the line number of a rejected record.
Column order varies between exports, so this module maps each line to its own file's header, using
only column expressions. Fields do not span lines, so large files can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions.arrays import take
from seatcast.functions.numeric import is_finite
from seatcast.functions.windows import cumulative_agg
from seatcast.runtime import materialise
from seatcast.sources import files

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long lines.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}


class MalformedCsvError(ValueError):
    """Raised when a line fails validation in strict mode."""


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _cast_field(raw_value: Column, dtype: str) -> Column:
    return (
        F.nullif(raw_value, F.lit(""))
        if dtype == "string"
        else raw_value.try_cast(dtype)
    )


def _all_fields_valid(raw_values: dict[str, Column], columns: dict[str, str]) -> Column:
    """Check that each non-string field is empty, or matches its type's pattern and is in range.

    No type pattern allows a comma, so a single regex can validate the comma-joined fields.
    """
    dtypes = {name: dtype for name, dtype in columns.items() if dtype != "string"}
    pattern = ",".join(f"(?:{TYPE_PATTERNS[dtype]})?" for dtype in dtypes.values())
    is_valid = F.concat_ws(",", *(raw_values[name] for name in dtypes)).rlike(
        rf"\A{pattern}\z"
    )
    for name, dtype in dtypes.items():
        value = (
            F.when(is_finite(F.col(name)), True) if dtype == "double" else F.col(name)
        )
        is_valid &= value.isNotNull() | (raw_values[name] == "")
    return is_valid


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory as ``file_name, line_no, line``.

    Line numbers are derived from a running total of per-split line counts, which avoids sorting
    large files.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = materialise(
        spark.read.text(files.require_exists(spark, path)).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    preceding_lines = cumulative_agg(F.sum("size"), file_window) - F.col("size")
    offsets_df = materialise(
        split_sizes_df.select(
            *split_keys, (preceding_lines + 1 - F.col("first")).alias("shift")
        )
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines_df.join(offsets_df, split_keys).select("file_name", line_no, "line")


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column names from each file's first line as ``file_name, header``."""
    header = split_fields(F.col("line")).alias("header")
    return materialise(
        lines_df.where(F.col("line_no") == 1).select("file_name", header)
    )


def validate_lines(
    lines_df: DataFrame, headers_df: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Parse each data line into typed columns and a rejection ``reason``.

    The reason is null for valid lines. Otherwise it is the first failed check: ``bad_header`` (a
    required column is missing or duplicated), ``field_count`` or ``bad_value``. Empty fields
    become null, whitespace is not trimmed and extra columns are ignored.
    """
    header = F.col("header")
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.when(
            F.size(header) - F.size(F.array_remove(header, name)) == 1,
            F.array_position(header, name).cast("int") - 1,
        ),
    )
    layouts_df = headers_df.select(
        "file_name", F.size(header).alias("width"), positions.alias("positions")
    ).where(F.forall("positions", lambda position: position.isNotNull()))
    fields = F.col("fields")
    raw_values = {name: F.get("texts", index) for index, name in enumerate(columns)}
    parsed_df = (
        lines_df.where(F.col("line_no") != 1)
        .join(layouts_df, "file_name", "left")
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("texts", take(fields, F.col("positions")))
        .withColumns(
            {
                name: _cast_field(raw_values[name], dtype)
                for name, dtype in columns.items()
            }
        )
    )
    reason = (
        F.when(F.col("width").isNull(), "bad_header")
        .when(F.size(fields) != F.col("width"), "field_count")
        .when(~_all_fields_valid(raw_values, columns), "bad_value")
    )
    return parsed_df.select(*lines_df.columns, *columns, reason.alias("reason"))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_df.where(F.col("reason").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_df.where(F.col("reason").isNotNull())


def raise_on_rejected(validated_df: DataFrame) -> None:
    """Raise ``MalformedCsvError`` for the first rejected line, if any."""
    rejected_df = filter_rejected(validated_df).select("file_name", "line_no", "reason")
    first_error = rejected_df.orderBy("file_name", "line_no").first()
    if first_error:
        raise MalformedCsvError(
            f"{first_error.file_name}, line {first_error.line_no}: {first_error.reason}"
        )

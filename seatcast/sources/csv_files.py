"""Reader for well-formed CSV files. Use ``csv_feeds`` for exports that may have malformed lines.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside a quoted field. This module uses quote parity instead: quotes come in pairs,
including escaped (doubled) ones, so a line starts inside a field if and only if an odd number of
quotes precede it. A running sum of per-split counts gives the parity at the start of each split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from seatcast.functions.windows import cumulative_agg
from seatcast.runtime import materialise, union_by_name
from seatcast.sources import files, schemas

# Strings must round-trip exactly, including quotes and leading or trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a nullValue that never occurs, unquoted empty fields are null and quoted ones are empty strings.
STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\0",
}
# Two stray quotes would merge all lines between them into one record, so longer records are errors.
MAX_RECORD_LINES = 100_000

_SPLIT_KEY = ["file", "split"]


def read_csv(
    spark: SparkSession, path: str, columns: dict[str, str], multi_line: bool = False
) -> DataFrame:
    """Read ``columns`` from CSV files that share a header; fail on missing columns or invalid values.

    ``multi_line`` allows line breaks in quoted fields. Files are still read in parallel splits, at
    the cost of materialising their lines once. In this mode, quotes must enclose whole fields only.
    """
    reader = spark.read.options(**CSV_DIALECT, **STRICT_OPTIONS, multiLine=multi_line)
    header = reader.csv(files.require_exists(spark, path)).columns
    schemas.require_columns(path, header, columns)
    fields = [
        StructField(name, DataType.fromDDL(columns.get(name, "string")))
        for name in header
    ]
    if not multi_line:
        return reader.schema(StructType(fields)).csv(path).select(*columns)

    parsed_header = _parse_record([StructField(name, StringType()) for name in header])
    header_mismatch_error = F.raise_error(
        F.concat(F.lit("The header differs in "), "file")
    )
    header_matches = F.array(*(parsed_header[name] for name in header)) == F.lit(header)
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_mismatch_error)
    )
    # The inline generator prevents predicate pushdown onto lines that are not complete records.
    parsed_df = (
        records(spark, path)
        .where(is_data)
        .select(F.inline(F.array(_parse_record(fields))))
    )
    return parsed_df.select(*columns)


def _parse_record(fields: list[StructField]) -> Column:
    return F.from_csv("text", StructType(fields).toDDL(), CSV_DIALECT | STRICT_OPTIONS)


def records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records as ``file, is_header, text``.

    Only splits with a line break inside a field are shuffled. Empty lines are skipped.
    """
    lines_df = materialise(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
            (F.regexp_count("value", F.lit('"')) % 2).alias("flips"),
        )
    )
    is_header = F.struct("split", "line").eqNullSafe(F.col("header"))
    lines_df = lines_df.join(_summarise_splits(lines_df), _SPLIT_KEY).withColumn(
        "is_header", is_header
    )
    is_simple_split = (F.col("split_flips") == 0) & (F.col("flips_before") % 2 == 0)
    preceding_flips = cumulative_agg(
        F.sum("flips"), Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    ) - F.col("flips")
    mixed_df = lines_df.where(~is_simple_split).withColumn(
        "flips_before", F.col("flips_before") + preceding_flips
    )
    is_complete = (F.col("flips") == 0) & (F.col("flips_before") % 2 == 0)
    records_df = union_by_name(
        [
            lines_df.where(is_simple_split),
            mixed_df.where(is_complete),
            _join_multiline_records(mixed_df.where(~is_complete)),
        ]
    )
    text = F.regexp_replace("text", r"\r\z", "").alias("text")
    return records_df.select("file", "is_header", text).where(F.col("text") != "")


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Count the lines that flip quote parity in and before each split, and locate the file header."""
    first_line = F.min(F.when(~F.col("text").isin("", "\r"), F.struct("split", "line")))
    file_window = Window.partitionBy("file")
    flips_before = cumulative_agg(
        F.sum("split_flips"), file_window.orderBy("split")
    ) - F.col("split_flips")
    splits_df = materialise(
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(F.sum("flips").alias("split_flips"), first_line.alias("header"))
        .withColumns(
            {"flips_before": flips_before, "header": F.min("header").over(file_window)}
        )
    )
    file_totals_df = splits_df.groupBy("file").agg(F.sum("split_flips").alias("flips"))
    if unclosed := file_totals_df.where("flips % 2 = 1").first():
        raise ValueError(f"A quoted field is never closed in {unclosed.file}")
    return splits_df


def _join_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble multiline records. A file's n-th one spans quote parity flips 2n and 2n + 1."""
    record_keys = ["file", "record"]
    fragments_df = fragments_df.withColumn("record", F.floor(F.col("flips_before") / 2))
    line_count = F.count("*").over(Window.partitionBy(*record_keys))
    too_many_lines_error = F.raise_error(
        F.concat(F.lit("A quoted field has too many lines in "), "file")
    )
    validated_text = F.when(line_count <= MAX_RECORD_LINES, F.col("text")).otherwise(
        too_many_lines_error
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    text = F.array_join(sorted_lines["text"], "\n")
    is_header = F.bool_or("is_header")
    grouped = fragments_df.withColumn("text", validated_text).groupBy(*record_keys)
    return grouped.agg(text.alias("text"), is_header.alias("is_header"))

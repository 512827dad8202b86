"""Access to the input tables in one or more data directories."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, SNAPSHOT_KEYS
from seatcast.operators.journeys import labels, get_distinct_journeys
from seatcast.runtime import union_by_name
from seatcast.sources import csv_feeds, files, schemas
from seatcast.sources.csv_files import read_csv
from seatcast.sources.tables import CsvTable, Outputs, ParquetTable

Folders = str | Sequence[str]


def _input_table_property(name: str) -> cached_property:
    return cached_property(lambda dataset: dataset.table(name))


def _candidate_tables(out: Outputs, name: str) -> list[ParquetTable | CsvTable]:
    """Return the upstream job outputs that can serve as an input table, in priority order."""
    alternatives = {
        "booking_ledger": [out.keyed_table("ledger", SNAPSHOT_KEYS)],
        "stored_matrix": [out.table("selected_matrix")],
        "feature_ranking": [out.csv("feature_ranking")],
    }
    return [*alternatives.get(name, []), out.table(name)]


class Dataset:
    """Input tables stored as ``<name>.parquet`` or ``<name>.csv``, or written by an upstream job.

    Directories are searched in order and the first match wins. Listing a job's output directory
    before the raw data therefore passes its loaded or corrected ledger, its selected matrix and
    ranking, or its models to the downstream job.

    A newline inside a CSV field is an error unless ``multi_line`` is set, which adds an extra scan.
    """

    ledger = _input_table_property("booking_ledger")
    updates = _input_table_property("ledger_updates")
    labelled = _input_table_property("labelled_journeys")
    scoring = _input_table_property("scoring_journeys")
    calendar = _input_table_property("holiday_calendar")
    matrix = _input_table_property("stored_matrix")
    ranking = _input_table_property("feature_ranking")
    experiments = _input_table_property("experiments")
    predictions = _input_table_property("member_predictions")
    forecast_a = _input_table_property("forecast_a")
    forecast_b = _input_table_property("forecast_b")
    models = _input_table_property("stored_models")
    trees = _input_table_property("stored_trees")

    def __init__(self, spark: SparkSession, folders: Folders, multi_line: bool = False):
        self.spark, self.multi_line = spark, multi_line
        folder_list = folders if isinstance(folders, list | tuple) else [folders]
        self.folders = [str(folder).rstrip("/") for folder in folder_list]

    @property
    def journeys(self) -> DataFrame:
        """Distinct journey keys across the labelled and scoring tables."""
        return get_distinct_journeys(self.labelled, self.scoring).select(*JOURNEY_KEYS)

    @property
    def labels(self) -> DataFrame:
        """One row per journey with a known final seat count."""
        return labels(self.labelled)

    def preferring(self, out: Outputs) -> "Dataset":
        """Return a dataset that searches the given output directory first."""
        return Dataset(self.spark, [out.folder, *self.folders], self.multi_line)

    def find(self, name: str) -> str | ParquetTable | CsvTable | None:
        """Return a table's path or the job output that provides it, or None if neither exists."""
        for folder in self.folders:
            for path in (f"{folder}/{name}.parquet", f"{folder}/{name}.csv"):
                if files.exists(self.spark, path):
                    return path
            for candidate in _candidate_tables(Outputs(self.spark, folder), name):
                if candidate.exists():
                    return candidate
        return None

    def locate(self, name: str) -> str | ParquetTable | CsvTable:
        """Like ``find``, but raise ``FileNotFoundError`` if the table is missing."""
        if (source := self.find(name)) is None:
            raise FileNotFoundError(
                f"Missing input table {name} in {', '.join(self.folders)}"
            )
        return source

    def require(self, *names: str) -> None:
        """Fail fast if any of the tables, or any of their declared columns, is missing."""
        for name in names:
            self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared columns, raising an error if any is missing."""
        source = self.locate(name)
        columns = schemas.TABLES.get(name)
        if isinstance(source, CsvTable):
            return source.read(columns, multi_line=True)
        if isinstance(source, ParquetTable):
            return source.read().select(*columns or "*")
        if source.endswith(".csv"):
            return read_csv(self.spark, source, columns, self.multi_line)
        if columns is None:
            return self.spark.read.parquet(source)
        df = self.spark.read.schema(schemas.to_ddl(columns)).parquet(source)
        if set(columns) - set(files.read_parquet_column_names(df) or columns):
            # Columns missing from the data files may be partition columns.
            schemas.require_columns(
                source, self.spark.read.parquet(source).columns, columns
            )
        return df

    def version(self, *names: str) -> int:
        """Return a hash of the path, size and modification time of every file in these tables."""
        paths = [getattr(source, "path", source) for source in map(self.locate, names)]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def stream(self, name: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
        """Read a Parquet table as a file stream that includes both existing and new files."""
        path = self.locate(name)
        if not (isinstance(path, str) and path.endswith(".parquet")):
            raise ValueError(f"Only Parquet files named {name}.parquet can be streamed")
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{path.rpartition('/')[0]}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(self.table(name).schema)
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)

    def export_lines(self, feeds: list[str]) -> DataFrame:
        """Read raw CSV lines from ``exports/<feed>``, falling back to the ``csv_lines`` table."""
        candidates = [f"{folder}/exports" for folder in self.folders]
        exports = next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )
        if exports is None:
            return self.table("csv_lines").where(F.col("feed").isin(feeds))
        feed_dfs = [
            csv_feeds.read_lines(self.spark, f"{exports}/{feed}").withColumn(
                "feed", F.lit(feed)
            )
            for feed in feeds
        ]
        return union_by_name(feed_dfs).withColumn(
            "line_id", F.xxhash64("file_name", "line_no")
        )

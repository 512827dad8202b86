"""Versioned storage for job outputs.

Every write goes to a new version directory and is committed by its ``_SUCCESS`` marker. A rerun
therefore replaces a table without deleting anything, and a failed write leaves the previous
version readable. Concurrent writes to the same table are not supported.
"""

import hashlib
import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatcast.runtime import new_scratch_path
from seatcast.sources import files
from seatcast.sources.csv_files import CSV_DIALECT, read_csv

log = logging.getLogger(__name__)

VERSION_PATTERN = re.compile(r"v(\d{8})(-patch)?")
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
ROW_GROUP_VALUES = 500_000


@dataclass
class VersionedFolder:
    """A directory of numbered versions, where the latest committed version is the current one."""

    spark: SparkSession
    path: str

    def finished(self) -> Iterator[str]:
        """Yield the directories of committed versions, newest first."""
        for name in reversed(files.list_dir(self.spark, self.path)):
            folder = f"{self.path}/{name}"
            if VERSION_PATTERN.fullmatch(name) and files.exists(
                self.spark, f"{folder}/_SUCCESS"
            ):
                yield folder

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.finished())

    def current(self) -> str:
        """Return the directory of the current version."""
        folder = next(self.finished(), None)
        if folder is None:
            raise FileNotFoundError(f"Nothing finished is stored at {self.path}")
        return folder

    def upcoming(self) -> str:
        """Return the next version's path, numbered after all committed and uncommitted versions."""
        matches = map(VERSION_PATTERN.match, files.list_dir(self.spark, self.path))
        latest = max((int(match[1]) for match in matches if match), default=0)
        return f"{self.path}/v{latest + 1:08d}"


class JsonDocument(VersionedFolder):
    """A small JSON document, such as a report or a set of model settings."""

    def replace(
        self, content, write_artifacts: Callable[[str], None] | None = None
    ) -> None:
        """Write a new version; ``write_artifacts`` can add files to its directory first."""
        folder = self.upcoming()
        if write_artifacts:
            write_artifacts(folder)
        files.write_json(self.spark, f"{folder}/content.json", content)
        files.write_json(self.spark, f"{folder}/_SUCCESS", {})

    def read(self):
        """Read the content of the current version."""
        return files.read_json(self.spark, f"{self.current()}/content.json")


class ParquetTable(VersionedFolder):
    """A Parquet table with optional metadata in a JSON sidecar file."""

    def replace(
        self, rows: DataFrame, metadata=None, options: dict | None = None
    ) -> DataFrame:
        """Write rows as a new version, with optional writer options, and read them back."""
        folder = self.upcoming()
        if metadata is not None:
            files.write_json(self.spark, f"{folder}.json", metadata)
        return self._write(rows, folder, SUCCESS_MARKER_OPTIONS | (options or {}))

    def _write(self, rows: DataFrame, folder: str, options: dict) -> DataFrame:
        rows.write.options(**options).parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.read.parquet(self.current())

    def note(self):
        """Return the metadata stored with the current version, if any."""
        path = f"{self.current()}.json"
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )


@dataclass
class BucketedTable(ParquetTable):
    """A table bucketed by ``key``, so a join on that key shuffles only the other side.

    Set ``dealt`` if the rows are already hash-partitioned by ``key`` into ``buckets`` partitions,
    which skips the shuffle on write.
    """

    key: list[str]
    buckets: int
    dealt: bool = False

    def _write(self, rows: DataFrame, folder: str, options: dict) -> DataFrame:
        schema_ddl = rows.schema.toNullable().toDDL()
        bucket_spec = {"columns": schema_ddl, "key": self.key, "buckets": self.buckets}
        files.write_json(self.spark, f"{folder}.buckets.json", bucket_spec)
        partitioned_df = (
            rows if self.dealt else rows.repartition(self.buckets, *self.key)
        )
        writer = partitioned_df.write.bucketBy(self.buckets, *self.key)
        with _temporary_table_name(self.spark) as name:
            writer.saveAsTable(
                name, "parquet", path=files.qualify_path(self.spark, folder), **options
            )
        return read_bucketed(self.spark, folder)

    def read(self) -> DataFrame:
        """Read the current version."""
        return read_bucketed(self.spark, self.current())


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read one version of a ``BucketedTable`` from any session, preserving its bucketing."""
    bucket_spec = files.read_json(spark, f"{folder}.buckets.json")
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({bucket_spec['columns']}) USING parquet LOCATION '{location}'"
            f" CLUSTERED BY ({', '.join(bucket_spec['key'])}) INTO {bucket_spec['buckets']} BUCKETS"
        )
        return spark.table(name).select("*")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
    leaves the data files in place.
    """
    name = f"seatcast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass
class KeyedTable(ParquetTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    If the key includes the travel date, rows are partitioned by month and sorted by date, so date
    filters skip most of the data. After ``max_patches`` patches, compaction rewrites the affected
    month partitions and leaves the others in place.
    """

    key: list[str]
    max_patches: int = 32

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write rows as a new base version and read them back."""
        self._write_months(rows, unchanged={})
        return self.read()

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. The operation is idempotent."""
        if not self.exists():
            self._write_months(rows, unchanged={})
            return
        folder = self.upcoming()
        patch_df = rows.withColumn("_version", F.lit(folder.rpartition("/")[2]))
        patch_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{folder}-patch")
        if len(self._layers()[1]) >= self.max_patches:
            self.compact()

    def compact(self) -> None:
        """Merge all patches into a new base version, rewriting only the affected partitions."""
        base, patches = self._layers()
        if patches:
            affected = (
                self.spark.read.parquet(*patches)
                .select(self._month())
                .distinct()
                .collect()
            )
            partitions = self._months(base)
            stale_paths = [
                partitions.pop(month) for (month,) in affected if month in partitions
            ]
            self._write_months(
                self._patched(base, stale_paths, patches), unchanged=partitions
            )

    def read(self) -> DataFrame:
        """Read the latest base version with all subsequent patches applied."""
        base, patches = self._layers()
        return self._patched(base, self._months(base).values(), patches)

    def unused(self) -> list[str]:
        """Return the directories of committed versions that are unreferenced and can be expired."""
        base, patches = self._layers()
        in_use = {
            f"{self.path}/{path.partition('/')[0]}"
            for path in self._months(base).values()
        }
        return sorted(set(self.finished()) - {base, *patches, *in_use})

    def _month(self) -> Column:
        return F.date_format("doj", "yyyy-MM") if "doj" in self.key else F.lit("all")

    def _write_months(self, rows: DataFrame, unchanged: dict[str, str]) -> None:
        folder = self.upcoming()
        metadata = {"schema": rows.schema.jsonValue(), "unchanged": unchanged}
        files.write_json(self.spark, f"{folder}.json", metadata)
        sort_cols = ["_month", *({"doj"} & set(self.key))]
        sorted_df = rows.withColumn("_month", self._month()).sortWithinPartitions(
            sort_cols
        )
        sorted_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy("_month").parquet(
            folder
        )

    def _months(self, base: str) -> dict[str, str]:
        """Map each month of a base version to its partition path, relative to the table root."""
        version = base.rpartition("/")[2]
        entries = files.list_dir(self.spark, base)
        written = {
            name.partition("=")[2]: f"{version}/{name}"
            for name in entries
            if "=" in name
        }
        return files.read_json(self.spark, f"{base}.json")["unchanged"] | written

    def _patched(
        self, base: str, partitions: Iterable[str], patches: list[str]
    ) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{base}.json")["schema"]
        )
        base_df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{p}" for p in partitions)
        )
        if not patches:
            return base_df
        patch_df = self.spark.read.schema(schema.add("_version", "string")).parquet(
            *patches
        )
        unchanged_df = base_df.join(patch_df, self.key, "left_anti")
        if len(patches) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
            patch_df = patch_df.withColumn("_age", F.row_number().over(newest_first))
            patch_df = patch_df.where(F.col("_age") == 1)
        return patch_df.select(*base_df.columns).unionByName(unchanged_df)

    def _layers(self) -> tuple[str, list[str]]:
        patches = []
        for folder in self.finished():
            if not folder.endswith("-patch"):
                return folder, patches
            patches.append(folder)
        raise FileNotFoundError(f"Nothing finished is stored at {self.path}")


class CsvTable(VersionedFolder):
    """CSV files with a header row, for results consumed by people or downstream systems."""

    def replace(self, rows: DataFrame) -> str:
        """Write rows as a new version and return its directory."""
        folder = self.upcoming()
        rows.write.options(**SUCCESS_MARKER_OPTIONS, **CSV_DIALECT).csv(folder)
        return folder

    def read(self, columns: dict[str, str], multi_line: bool = False) -> DataFrame:
        """Read the given columns of the current version; see ``read_csv`` for ``multi_line``."""
        return read_csv(self.spark, self.current(), columns, multi_line)


class Outputs:
    """The output directory for a job's tables and reports."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> ParquetTable:
        """Return the named Parquet table."""
        return ParquetTable(self.spark, self.path(name))

    def bucketed_table(
        self, name: str, key: list[str], num_buckets: int, prepartitioned: bool = False
    ) -> BucketedTable:
        """Return the named bucketed table, which is not shuffled when joined on ``key``."""
        return BucketedTable(
            self.spark, self.path(name), key, num_buckets, prepartitioned
        )

    def keyed_table(self, name: str, key: list[str]) -> KeyedTable:
        """Return the named Parquet table with support for upserts on ``key``."""
        return KeyedTable(self.spark, self.path(name), key)

    def csv(self, name: str) -> CsvTable:
        """Return the named CSV table."""
        return CsvTable(self.spark, self.path(name))

    def document(self, name: str) -> JsonDocument:
        """Return the named JSON document."""
        return JsonDocument(self.spark, self.path(name))

    def report(self, name: str, **metrics) -> None:
        """Log metrics and save them with a timestamp under ``reports/<name>``."""
        log.info("%s: %s", name, metrics)
        reported_at = datetime.now(timezone.utc).isoformat()
        self.document(f"reports/{name}").replace(
            {**metrics, "reported_at": reported_at}
        )


def array_write_options(width: int) -> dict:
    """Return Parquet writer options for rows that each hold an array of ``width`` numbers.

    Readers size their batches by row count, so row groups are kept small. Individual values rarely
    repeat but sequences do, so a large-window codec works better than dictionary encoding.
    """
    group_rows = math.ceil(ROW_GROUP_VALUES / max(width, 1))
    return {
        "parquet.block.row.count.limit": group_rows,
        "compression": "zstd",
        **NO_DICTIONARY_OPTIONS,
    }


def fingerprint(*settings) -> str:
    """Hash the settings, to check whether a stored output was built with the same ones."""
    return hashlib.sha256(json.dumps(settings).encode()).hexdigest()


def records(summary_df: DataFrame) -> list[dict]:
    """Collect a summary as dicts for a report. Its size must not grow with the input data."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]

"""File-based tables with versioning and atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, and handles one table at a time. Here every
write goes to a new folder, ``<root>/<schema>/<table>/write=<id>``, and becomes visible only once a small manifest
references it. A job that fails midway therefore changes nothing, and several tables can be committed atomically.

There are two series of manifests: ``built`` is what the jobs last wrote, ``published`` what last passed the checks.
"""

import json
import logging
from collections import defaultdict, deque
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tallyhouse.optimizer import is_small_input
from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.buckets import (
    BucketSpec,
    read_bucketed_table,
    write_bucketed_table,
)
from tallyhouse.storage.files import Folder, ManagedFolder
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.views import register_views

log = logging.getLogger(__name__)

FORMATS = ("parquet", "orc")
PARTITION_GRAINS = ("year", "month", "day")
WHOLE_TABLE_PARTITION = "all"
MAX_COMMIT_ATTEMPTS = 10
MAX_RETAINED_MANIFESTS = 100

_PARTITION_COLUMN = "part"


class MissingTable(LookupError):
    """Raised when a table has not been written or published yet."""


def get_unqualified_name(table_name: str) -> str:
    """Strip the schema from a ``schema.table`` name."""
    return table_name.split(".")[1]


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table: its schema and the folders of each partition, oldest first.

    ``settled`` holds the number of leading folders in each partition that have already been compacted.
    ``buckets`` holds the bucket key and bucket count of each bucketed folder.
    """

    name: str
    columns: dict[str, Any]
    file_format: str
    parts: dict[str, list[str]]
    partition_by: str | None = None
    grain: str | None = None
    settled: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    buckets: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table's schema, including column descriptions."""
        return StructType.fromJson(self.columns)

    @property
    def home(self) -> str:
        """The table's base folder, relative to the warehouse root."""
        return self.name.replace(".", "/")

    @property
    def writes(self) -> set[str]:
        """The ``write=<id>`` folders that contain this version's files."""
        return {
            "/".join(folder.split("/")[:3])
            for folders in self.parts.values()
            for folder in folders
        }

    @property
    def bucketed_folder(self) -> str | None:
        """The bucketed folder that holds the whole table, if any. None once rows have been appended or replaced."""
        folders = [
            folder
            for partition_folders in self.parts.values()
            for folder in partition_folders
        ]
        return folders[0] if len(folders) == 1 and folders[0] in self.buckets else None

    @property
    def period(self) -> Column:
        """The expression that gives each row's partition value in a partitioned table."""
        return self.period_of(F.col(self.partition_by))

    def period_of(self, timestamp: Column) -> Column:
        """Return the partition value for ``timestamp``: its date truncated to the table's partition grain."""
        day = F.to_date(timestamp)
        return day if self.grain == "day" else F.trunc(day, self.grain)

    def with_properties(self, **properties: Any) -> "TableVersion":
        """Return a copy with added properties, such as stream progress, that are committed atomically with the data."""
        return replace(self, properties=self.properties | properties)

    def without_folders(self, folders: Iterable[str]) -> "TableVersion":
        """Return a copy that excludes the data in ``folders``."""
        dropped = set(folders)
        partitions = {
            key: [path for path in paths if path not in dropped]
            for key, paths in self.parts.items()
        }
        return replace(
            self, parts={key: paths for key, paths in partitions.items() if paths}
        )

    def on_top_of(
        self, base: "TableVersion | None", *, dropping: Iterable[str] = ()
    ) -> "TableVersion":
        """Combine this version with the data and properties of ``base``, excluding base partitions in ``dropping``."""
        if base is None:
            return self
        dropped = set(dropping)
        retained = {
            key: folders for key, folders in base.parts.items() if key not in dropped
        }
        partitions = {
            key: retained.get(key, []) + self.parts.get(key, [])
            for key in sorted({*retained, *self.parts})
        }
        return replace(
            self, parts=partitions, properties=base.properties | self.properties
        )


class Warehouse:
    """A snapshot of the tables under ``root``, taken when it is opened, plus this instance's own commits.

    ``file_format`` and ``grain`` (the period that one partition covers) apply to newly written tables.
    Jobs that write different tables can run concurrently. If two write the same table, the later commit fails.

    With ``keep_versions``, a long-running job deletes its own writes once they are neither published nor part of
    the table's latest ``keep_versions`` versions. Files written by other jobs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        grain: str = "month",
        series: str = "built",
        keep_versions: int | None = None,
    ):
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown storage format {file_format!r}; choose from {FORMATS}."
            )
        if grain not in PARTITION_GRAINS:
            raise ValueError(
                f"Unknown partition grain {grain!r}; choose from {PARTITION_GRAINS}."
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self.grain = grain
        self._series = series
        self._manifests = Folder(spark, f"{self.root}/_manifests/{series}")
        self._commit_lock = Lock()
        self._keep_versions = keep_versions
        self._recent: dict[str, deque[TableVersion]] = defaultdict(
            lambda: deque(maxlen=keep_versions)
        )
        self._behind_views: dict[str, list[TableVersion]] = defaultdict(list)
        self._staged: dict[str, ManagedFolder] = {}
        self._freeable: dict[str, ManagedFolder] = {}
        _, self.tables = self._read_latest_manifest()

    @classmethod
    def temporary(
        cls, spark: SparkSession, keep_versions: int | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space, for tables that need not outlive the session."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse").path,
            keep_versions=keep_versions,
        )

    def version_of(self, table_name: str) -> TableVersion:
        """Return the committed version of a table, given its ``schema.table`` name."""
        if table_name not in self.tables:
            raise MissingTable(f"{self._manifests.path} lists no table {table_name}.")
        return self.tables[table_name]

    def read(self, table_name: str, since: date | None = None) -> DataFrame:
        """Read the committed version of a table, pruning any date partitions that end before ``since``."""
        version = self.version_of(table_name)
        if since is None or version.grain is None:
            return self.load(version)
        start = {
            "day": since,
            "month": since.replace(day=1),
            "year": since.replace(month=1, day=1),
        }[version.grain]
        return self.load(
            version,
            (partition for partition in version.parts if partition >= str(start)),
        )

    def load(
        self, version: TableVersion, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a staged or committed version. If ``partitions`` is given, no other folders are listed or scanned."""
        selected = version.parts if partitions is None else sorted(set(partitions))
        paths = [
            f"{self.root}/{folder}"
            for partition in selected
            for folder in version.parts.get(partition, [])
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], version.schema)
        reader = self.spark.read.format(version.file_format).schema(version.schema)
        if version.grain != "day":
            return reader.load(paths)
        return reader.load(paths, basePath=f"{self.root}/{version.home}").to(
            version.schema
        )

    def load_bucketed(self, version: TableVersion) -> DataFrame:
        """Like ``load``, but preserve any bucketing so joins and aggregations on the bucket key avoid a shuffle."""
        if not (folder := version.bucketed_folder):
            return self.load(version)
        buckets = BucketSpec(**version.buckets[folder])
        return read_bucketed_table(
            self.spark,
            f"{self.root}/{folder}",
            version.schema,
            version.file_format,
            buckets,
        )

    def stage(
        self,
        table_name: str,
        df: DataFrame,
        partition: str = WHOLE_TABLE_PARTITION,
        buckets: BucketSpec | None = None,
    ) -> TableVersion:
        """Write ``df`` as one partition of a new version, which is invisible to readers until it is committed."""
        version, folder = self._new_version(table_name, df)
        path = f"{self.root}/{folder}"
        options = self._write_options()
        if buckets:
            write_bucketed_table(df, path, version.file_format, buckets, options)
            version = replace(version, buckets={folder: buckets._asdict()})
        else:
            df.write.save(path, version.file_format, mode="append", **options)
        return replace(version, parts={partition: [folder]})

    def stage_parts(
        self, table_name: str, df: DataFrame, partition_expr: Column
    ) -> TableVersion:
        """Like ``stage``, but partition the rows by ``partition_expr``."""
        version, folder = self._new_version(table_name, df)
        return self._write_parts(
            version,
            folder,
            df.withColumn(_PARTITION_COLUMN, partition_expr),
            _PARTITION_COLUMN,
        )

    def stage_partitioned(
        self,
        table_name: str,
        df: DataFrame,
        partition_by: str,
        grain: str | None = None,
        *,
        balanced: bool = False,
    ) -> TableVersion:
        """Like ``stage``, but write one partition per period of the date or timestamp column ``partition_by``.

        Rebalancing writes a small partition as one file and splits a large one across many tasks. Files are sorted
        by time, so date filters can skip row groups. A table with daily partitions on a date column is partitioned
        by that column directly, so filters on it prune partitions without opening any files.

        Set ``balanced`` if ``df`` is already spread evenly over large tasks, to skip the shuffle and write one file per
        task and month or year. Daily partitions are always rebalanced, since their files would otherwise be too small.
        """
        version, folder = self._new_version(table_name, df)
        version = replace(version, partition_by=partition_by, grain=grain or self.grain)
        if version.grain == "day" and df.schema[partition_by].dataType == DateType():
            return self._write_parts(
                version, folder, _repartition_by_period(partition_by, df), partition_by
            )
        output_df = df.withColumn(_PARTITION_COLUMN, version.period)
        if not balanced or version.grain == "day":
            output_df = _repartition_by_period(_PARTITION_COLUMN, output_df)
        return self._write_parts(
            version,
            folder,
            output_df.sortWithinPartitions(_PARTITION_COLUMN, partition_by),
            _PARTITION_COLUMN,
        )

    def extendable(self, table_name: str) -> TableVersion | None:
        """Return the committed version to append to, or None if there is none. Raise if its file format differs."""
        version = self.tables.get(table_name)
        if version and version.file_format != self.file_format:
            raise ValueError(
                f"{table_name} is stored as {version.file_format}; open the warehouse the same way to add to it."
            )
        return version

    def commit(self, *versions: TableVersion) -> None:
        """Commit all ``versions`` atomically."""
        changes = {version.name: version for version in versions}
        with self._commit_lock:
            for _ in range(MAX_COMMIT_ATTEMPTS):
                sequence_number, latest = self._read_latest_manifest()
                if conflicts := [
                    name
                    for name in changes
                    if latest.get(name) != self.tables.get(name)
                ]:
                    raise RuntimeError(
                        f"Another job has changed {', '.join(conflicts)} meanwhile."
                    )
                manifest = json.dumps(
                    [asdict(version) for version in (latest | changes).values()]
                )
                if self._manifests.create_text(
                    f"{sequence_number + 1:010d}.json", manifest
                ):
                    self.tables = self.tables | changes
                    log.info("Now %s: %s", self._series, ", ".join(changes))
                    self._free_superseded(versions)
                    return
        raise RuntimeError(f"Could not add a manifest to {self._manifests.path}.")

    def published(self) -> "Warehouse":
        """Open the published warehouse that dashboards read, which contains only tables that passed the checks."""
        return Warehouse(
            self.spark, self.root, self.file_format, self.grain, series="published"
        )

    def publish(self, table_names: Iterable[str]) -> None:
        """Atomically publish the tables' current versions, then update the catalog views. No data is copied."""
        published = self.published()
        versions = {name: self.tables[name] for name in table_names}
        for name, version in versions.items():
            self._behind_views[name].append(version)
        published.commit(*versions.values())
        register_views(published, versions)
        with self._commit_lock:
            self._behind_views |= {
                name: [version] for name, version in versions.items()
            }
            self._free_superseded([])

    def superseded_folders(self) -> list[str]:
        """List the write folders that neither series references. Deleting them is left to the storage owner."""
        versions = (*self.tables.values(), *self.published().tables.values())
        in_use = {write_dir for version in versions for write_dir in version.writes}
        table_dirs = sorted(version.home for version in self.tables.values())
        write_dirs = [
            f"{path}/{name}"
            for path in table_dirs
            for name in Folder(self.spark, f"{self.root}/{path}").names()
        ]
        return [
            f"{self.root}/{write_dir}"
            for write_dir in write_dirs
            if write_dir not in in_use
        ]

    def superseded_manifests(self) -> list[str]:
        """List all manifests in this series except the latest. Every commit, and so every micro-batch, adds one."""
        names = [name for name in self._manifests.names() if name.endswith(".json")]
        return [f"{self._manifests.path}/{name}" for name in names[:-1]]

    def _new_version(self, table_name: str, df: DataFrame) -> tuple[TableVersion, str]:
        version = TableVersion(
            table_name, df.schema.toNullable().jsonValue(), self.file_format, parts={}
        )
        folder = ManagedFolder(self.spark, f"{self.root}/{version.home}", "write=")
        write_dir = f"{version.home}/{folder.name}"
        if self._keep_versions:
            self._staged[write_dir] = folder
        return version, write_dir

    def _write_options(self) -> dict[str, str]:
        """Return writer options. Parquet v2 delta-encodes IDs and timestamps; a codec set on the session is kept."""
        if self.file_format != "parquet":
            return {}
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return {"compression": codec, "parquet.writer.version": "v2"}

    def _free_superseded(self, committed: Iterable[TableVersion]) -> None:
        if not self._keep_versions:
            return
        for version in committed:
            self._recent[version.name].append(version)
            self._freeable |= {
                path: self._staged.pop(path)
                for path in version.writes
                if path in self._staged
            }
        retained = [
            *self._recent.values(),
            *self._behind_views.values(),
            self.published().tables.values(),
        ]
        in_use = {
            path
            for versions in retained
            for version in versions
            for path in version.writes
        }
        for path in self._freeable.keys() - in_use:
            self._freeable.pop(path).remove()
        self._manifests.remove_created(keep=MAX_RETAINED_MANIFESTS)

    def _write_parts(
        self, version: TableVersion, folder: str, df: DataFrame, partition_by: str
    ) -> TableVersion:
        path = f"{self.root}/{folder}"
        prefix = f"{partition_by}="
        df.write.save(
            path,
            version.file_format,
            mode="append",
            partitionBy=partition_by,
            **self._write_options(),
        )
        partition_dirs = [
            name for name in Folder(self.spark, path).names() if name.startswith(prefix)
        ]
        return replace(
            version,
            parts={
                name.removeprefix(prefix): [f"{folder}/{name}"]
                for name in partition_dirs
            },
        )

    def _read_latest_manifest(self) -> tuple[int, dict[str, TableVersion]]:
        latest = self._manifests.last_name("*.json")
        if latest is None:
            return 0, {}
        entries = json.loads(self._manifests.read_text(latest))
        return int(latest.removesuffix(".json")), {
            entry["name"]: TableVersion(**entry) for entry in entries
        }


def _repartition_by_period(period_col: str, df: DataFrame) -> DataFrame:
    """Rebalance by ``period_col``. Repartition small inputs instead, or one task would write every folder serially."""
    if is_small_input(df):
        return df.repartition(
            min(df.sparkSession.sparkContext.defaultParallelism, 32), period_col
        )
    return df.hint("rebalance", period_col)

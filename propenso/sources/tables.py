"""Versioned, file-based tables that an interrupted job cannot corrupt.

Every write goes to a new version directory and is committed by adding a marker file next to its
data. Readers therefore never see partial writes, a table can be rebuilt from itself, and nothing is
ever deleted. Each table supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from propenso.functions.sql import quoted
from propenso.operators.latest import get_latest_per_key, drop_superseded
from propenso.sources.buckets import read_bucketed, write_bucketed
from propenso.sources.files import Folder, escape_glob

# Maximum number of upserts merged on read before they are compacted into a full snapshot.
MAX_PENDING_UPSERTS = 16

_VERSION_COLUMN = "table_version"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"{_VERSION_COLUMN}=(\d+)/_DONE_(whole|added)(?:_(-?\d+))?$"
)


@dataclass(frozen=True, order=True)
class Version:
    """A committed write: a full snapshot (`whole`) or a delta, with an optional batch ID."""

    number: int
    whole: bool
    batch: int | None

    @classmethod
    def from_marker(cls, path: str) -> "Version":
        number, write_type, batch = _COMMIT_MARKER_PATTERN.search(path).groups()
        return cls(
            int(number), write_type == "whole", None if batch is None else int(batch)
        )

    @property
    def folder(self) -> str:
        return f"{_VERSION_COLUMN}={self.number}"

    @property
    def marker(self) -> str:
        batch = "" if self.batch is None else f"_{self.batch}"
        return f"{self.folder}/_DONE_{'whole' if self.whole else 'added'}{batch}"


@dataclass(frozen=True)
class VersionMetadata:
    """Metadata needed to read a version, stored in its commit marker."""

    schema: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    bucketing: tuple[str, int] | None = None


class StoredTable:
    """A versioned table that supports overwrite, append and upsert.

    Each write returns the rows it stored. Writes with a `batch` ID are idempotent, so a load or
    micro-batch can be replayed safely.
    """

    def __init__(
        self, root: Folder, name: str, buckets: int, on_change: Callable[[], None]
    ):
        self.name = name
        self._root = root
        self._buckets = buckets
        self._on_change = on_change
        self._finished: list[Version] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def batches(self) -> list[int]:
        """Return the applied batch IDs in commit order."""
        return [
            version.batch for version in self._versions() if version.batch is not None
        ]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the distinct keys in `among`.

        The filter is applied to the base snapshot and the deltas before they are merged, which
        avoids shuffling or sorting a bucketed table.
        """
        active_versions = self._live()
        if not active_versions:
            raise LookupError(f"table {self.name} has not been written")
        metadata = self._layout(active_versions[-1])
        key = list(metadata.key)
        order_by = [*metadata.newest_by, _VERSION_COLUMN]
        if among is None and (not key or len(active_versions) == 1):
            return self._scan(active_versions, metadata)

        def scan_filtered(
            versions: Sequence[Version], metadata: VersionMetadata
        ) -> DataFrame:
            rows = self._scan(versions, metadata, _VERSION_COLUMN)
            if among is None:
                return rows
            keys_df = among
            if metadata.bucketing:
                keys_df = among.repartition(metadata.bucketing[1], *among.columns).hint(
                    "shuffle_hash"
                )
            return rows.join(keys_df, among.columns, "left_semi")

        base_df = scan_filtered(
            active_versions[:1], self._whole_layout(active_versions)
        )
        if len(active_versions) == 1:
            return base_df.drop(_VERSION_COLUMN)
        changes_df = scan_filtered(active_versions[1:], metadata)
        if not key:
            return base_df.unionByName(changes_df).drop(_VERSION_COLUMN)
        latest_df = (
            get_latest_per_key(changes_df, key, order_by)
            if len(active_versions) > 2
            else changes_df
        )
        if metadata.newest_by:
            unchanged_df = drop_superseded(base_df, latest_df, key, order_by)
            latest_df = drop_superseded(latest_df, base_df, key, order_by)
        else:
            unchanged_df = base_df.join(changes_df.select(*key), key, "left_anti")
        return latest_df.unionByName(unchanged_df).drop(_VERSION_COLUMN)

    def as_sql(self) -> str:
        """Build a SQL query that reads the current rows directly from the data files."""
        active_versions = self._live()
        metadata = self._layout(active_versions[-1])
        columns = self.read().dtypes
        casts = ", ".join(
            f"CAST({quoted(n)} AS {dtype}) AS {quoted(n)}" for n, dtype in columns
        )
        nulls = ", ".join(f"NULL AS {quoted(name)}" for name, _ in columns)
        scans = [
            f"SELECT {casts}, {version.number} AS {_VERSION_COLUMN} "
            f"FROM {metadata.file_format}.{quoted(escape_glob(self._locate(version)))}"
            for version in active_versions
            if self._root.glob(f"{escape_glob(self.name)}/{version.folder}/[!_.]*")
        ]
        union_sql = (
            " UNION ALL ".join(scans)
            or f"SELECT {nulls}, 0 AS {_VERSION_COLUMN} WHERE false"
        )
        if not metadata.key or len(active_versions) == 1:
            return f"SELECT {casts} FROM ({union_sql})"
        order_by = ", ".join(
            f"{quoted(name)} DESC" for name in (*metadata.newest_by, _VERSION_COLUMN)
        )
        key = ", ".join(map(quoted, metadata.key))
        row_number_sql = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
        return f"SELECT {casts} FROM (SELECT *, {row_number_sql} AS _age FROM ({union_sql})) WHERE _age = 1"

    def replace(
        self,
        rows: DataFrame,
        batch: int | None = None,
        file_format: str = "parquet",
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with the given rows.

        `bucket_by` names a unique key to bucket by, if the warehouse has bucketing enabled.
        """
        bucketing = (bucket_by, self._buckets) if bucket_by and self._buckets else None
        metadata = VersionMetadata(rows.schema.json(), file_format, bucketing=bucketing)
        return self._write(rows, metadata, whole=True, batch=batch)

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from `rows` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(rows)

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows. All appends to a table must have the same columns and partitioning."""
        metadata = VersionMetadata(rows.schema.json(), partition_by=partition_by)
        return self._write(rows, metadata, whole=False, batch=batch)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        batch: int | None = None,
    ) -> DataFrame:
        """Upsert rows by `key`, which must be unique and non-null.

        An incoming row replaces the existing row unless the existing `newest_by` values are greater.
        Only incoming rows are written, so cost scales with the size of the change, not the table.
        """
        if len(self._live()) > MAX_PENDING_UPSERTS:
            self.compact()
        metadata = VersionMetadata(rows.schema.json(), key=key, newest_by=newest_by)
        return self._write(rows, metadata, whole=False, batch=batch)

    def compact(self) -> None:
        """Compact all appends and upserts into one snapshot, preserving the batch history."""
        rows, active_versions = self.read(), self._live()
        if len(active_versions) > 1:
            metadata = self._whole_layout(active_versions)
            if metadata.partition_by:
                rows = rows.hint("rebalance", *metadata.partition_by)
            self._write(rows, metadata, whole=True, batch=None)

    def superseded(self) -> list[str]:
        """List paths of old versions and aborted writes, whose data a retention job may delete."""
        active_numbers = {version.number for version in self._live()}
        stale_numbers = (
            number
            for number in range(1, max(active_numbers, default=0))
            if number not in active_numbers
        )
        return [
            self._root.locate(f"{self.name}/{_VERSION_COLUMN}={number}")
            for number in stale_numbers
        ]

    def _write(
        self, rows: DataFrame, metadata: VersionMetadata, whole: bool, batch: int | None
    ) -> DataFrame:
        if batch is not None:
            for version in self._versions():
                if version.batch == batch:
                    return self._scan([version], self._layout(version))
        last_committed = max(
            (version.number for version in self._versions()), default=0
        )
        version = Version(
            max(self._begun_after(last_committed), default=last_committed) + 1,
            whole,
            batch,
        )
        path = self._locate(version)
        if metadata.bucketing:
            write_bucketed(rows, path, *metadata.bucketing)
        else:
            rows.write.partitionBy(*metadata.partition_by).save(
                path, metadata.file_format
            )
        self._root.write_json(f"{self.name}/{version.marker}", asdict(metadata))
        self._on_change()
        return self._scan([version], metadata)

    def _scan(
        self,
        versions: Sequence[Version],
        metadata: VersionMetadata,
        *extra_columns: str,
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(metadata.schema))
        columns = [*map(quoted, schema.names), *extra_columns]
        if metadata.bucketing:
            [version] = versions
            rows = read_bucketed(
                self._root.spark, self._locate(version), schema, *metadata.bucketing
            )
            rows = rows.selectExpr(
                "*", f"bigint({version.number}) AS {_VERSION_COLUMN}"
            )
        else:
            reader = self._root.spark.read.schema(schema.add(_VERSION_COLUMN, "long"))
            paths = [escape_glob(self._locate(version)) for version in versions]
            rows = reader.load(
                paths, metadata.file_format, basePath=self._root.locate(self.name)
            )
        return rows.selectExpr(*columns)

    def _versions(self) -> list[Version]:
        """Return committed versions. The listing is cached; later calls only check for new ones."""
        numbers = (
            self._begun_after(self._finished[-1].number) if self._finished else ["*"]
        )
        for number in numbers:
            paths = self._root.glob(
                f"{escape_glob(self.name)}/{_VERSION_COLUMN}={number}/_DONE_*"
            )
            self._finished = self._finished + sorted(map(Version.from_marker, paths))
        return self._finished

    def _begun_after(self, version_number: int) -> list[int]:
        """Return the version numbers of later writes, whether committed or aborted."""
        prefix = f"{self.name}/{_VERSION_COLUMN}="
        return list(
            takewhile(
                lambda n: self._root.exists(f"{prefix}{n}"), count(version_number + 1)
            )
        )

    def _live(self) -> list[Version]:
        versions = self._versions()
        start = max(
            (i for i, version in enumerate(versions) if version.whole), default=0
        )
        return versions[start:]

    def _layout(self, version: Version) -> VersionMetadata:
        return VersionMetadata(**self._root.read_json(f"{self.name}/{version.marker}"))

    def _whole_layout(self, active_versions: Sequence[Version]) -> VersionMetadata:
        """Return the latest metadata with the base version's bucketing (deltas are not bucketed)."""
        return replace(
            self._layout(active_versions[-1]),
            bucketing=self._layout(active_versions[0]).bucketing,
        )

    def _locate(self, version: Version) -> str:
        return self._root.locate(f"{self.name}/{version.folder}")

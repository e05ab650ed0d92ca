"""The tables, views and reports that jobs refer to by name."""

import copy
import hashlib
import re
from collections.abc import Mapping
from functools import cached_property, partial
from threading import Lock
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from propenso.functions.sql import quoted
from propenso.runtime import create_local_dataframe
from propenso.sources.files import Folder, escape_glob
from propenso.sources.scratch import new_scratch_path
from propenso.sources.tables import StoredTable

_NAME_PATTERN = re.compile(r"\w[\w.=-]*(/\w[\w.=-]*)*")
_PUBLISHED_FILE = "published.json"
# Target maximum rows per bucket, used when the warehouse has no configured bucket count.
ROWS_PER_BUCKET = 1_000_000


class Warehouse:
    """A directory of stored tables, views and reports, layered over read-only inputs.

    Names resolve in this order: session tables, stored tables and views, Parquet inputs in
    `sources` (`<name>.parquet`, a file or directory), then the Spark catalog. Without a `root`,
    writes go to a new directory in the shared scratch space. `declared` maps inputs to their
    schemas, which skips schema inference and enables streaming reads. When `buckets` is set,
    tables written with a bucket key can be joined without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        sources: str | None = None,
        declared: Mapping[str, str] | None = None,
        schema: str | None = None,
        buckets: int = 0,
    ):
        if buckets < 0:
            raise ValueError(f"the number of buckets cannot be {buckets}")
        if buckets and root and escape_glob(root) != root:
            raise ValueError(
                f"Spark cannot keep buckets in a folder with wildcards: {root}"
            )
        self.spark = spark
        self.buckets = buckets
        self._folder = Folder(spark, root) if root else None
        self._folder_lock = Lock()
        self._sources = sources
        self._declared = declared or {}
        self._schema = schema
        self._schemas: dict[str, Warehouse] = {}
        self._session_tables: dict[str, DataFrame] = {}

    @property
    def folder(self) -> Folder:
        """The warehouse root directory. Scratch space is allocated lazily on first access."""
        with self._folder_lock:
            self._folder = self._folder or Folder(
                self.spark, new_scratch_path(self.spark)
            )
            return self._folder

    def in_schema(self, schema: str | None) -> "Warehouse":
        """Return a warehouse scoped to a schema's subdirectory and Spark catalog namespace.

        None or an empty string selects the default schema and returns this warehouse.
        """
        if not schema:
            return self
        if schema not in self._schemas:
            root = self.folder.locate(_validate_name(schema))
            warehouse = Warehouse(
                self.spark, root, self._sources, self._declared, schema, self.buckets
            )
            self._schemas[schema] = warehouse
        return self._schemas[schema]

    def with_buckets_for(self, row_count: int) -> "Warehouse":
        """Return a warehouse with the configured bucket count, or one sized for `row_count`."""
        if self.buckets or escape_glob(self.folder.path) != self.folder.path:
            return self
        bucketed = copy.copy(self)
        bucketed.buckets, bucketed._schemas = (
            1 << (row_count // ROWS_PER_BUCKET).bit_length(),
            {},
        )
        return bucketed

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table or view."""
        if name in self._session_tables:
            return self._session_tables[name]
        if self._folder:
            if self.has_table(name):
                return self.table(name).read()
            if view := self.folder.read_json(f"{name}/view.json"):
                return self.sql(view["query"], **view["tables"])
        if self._in_sources(name):
            reader = self.spark.read
            if name in self._declared:
                reader = reader.schema(self._declared[name])
            return reader.parquet(escape_glob(self._inputs.locate(f"{name}.parquet")))
        return self.spark.table(self._catalog_name(name))

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it is missing."""
        if self.has_table(name) or self.has_input(name):
            return self.read(name)
        return create_local_dataframe(self.spark, [], self._declared[name])

    def read_stream(self, name: str, batch_bytes: int = 64 << 30) -> DataFrame:
        """Read a declared input as a file stream, with about `batch_bytes` per micro-batch."""
        if not self._sources:
            raise ValueError(f"streaming {name} needs a folder of sources")
        # Unlike a plain path, a glob pattern can refer to either a single file or a directory.
        pattern = f"{escape_glob(self._inputs.path)}/{{{_validate_name(name)}.parquet}}"
        reader = self.spark.readStream.schema(self._declared[name])
        # By default, Spark skips files more than a week older than the newest one.
        return reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        ).parquet(pattern)

    def sql(
        self, query: str, args: dict[str, Any] | None = None, **tables: str
    ) -> DataFrame:
        """Run a SQL query, binding `{placeholders}` to named tables and `:markers` to `args`."""
        dfs = {placeholder: self.read(name) for placeholder, name in tables.items()}
        return self.spark.sql(query, args, **dfs)

    def table(self, name: str) -> StoredTable:
        """Return a handle for writing to a table."""
        on_change = partial(self._follow, name)
        return StoredTable(self.folder, _validate_name(name), self.buckets, on_change)

    def has_table(self, name: str) -> bool:
        """Return whether the table is stored in this warehouse."""
        return bool(_NAME_PATTERN.fullmatch(name)) and self.table(name).exists()

    def has_input(self, name: str) -> bool:
        """Return whether the table exists in the source directory or the Spark catalog."""
        return self._in_sources(name) or self.spark.catalog.tableExists(
            self._catalog_name(name)
        )

    def define_view(self, name: str, query: str, **tables: str) -> DataFrame:
        """Create or replace a view that reflects changes to its tables. See `sql` for the syntax.

        The definition is persisted and also registered as a temporary view in this session. That
        view also reflects new source files and writes from any handle in this application.
        """
        self.store_view(name, query, **tables)
        table_refs = {
            placeholder: self._live_name(table) for placeholder, table in tables.items()
        }
        view = quoted(self._session_name(name))
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query.format(**table_refs)}"
        )
        return self.sql(query, **tables)

    def store_view(self, name: str, query: str, **tables: str) -> None:
        """Persist a view definition for warehouse reads, without registering a temporary view."""
        self.folder.write_json(
            f"{_validate_name(name)}/view.json", {"query": query, "tables": tables}
        )

    def publish(self, name: str) -> str:
        """Register a stored table or view in the Spark catalog and return its catalog name.

        Any session that shares the catalog can then query it without this library. It is registered
        as a view, which sessions do not cache, and every later write repoints it to the new files.
        A view's underlying tables must be published first.
        """
        if view := self.folder.read_json(f"{_validate_name(name)}/view.json"):
            table_refs = {
                key: self._published_name(table)
                for key, table in view["tables"].items()
            }
            query = view["query"].format(**table_refs)
        else:
            query = self.table(name).as_sql()
            self.folder.write_json(
                f"{name}/{_PUBLISHED_FILE}", self._published_name(name)
            )
        if self._schema:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(self._schema)}")
        published_name = self._published_name(name)
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(published_name) else "CREATE"
        )
        self.spark.sql(f"{ddl_command} VIEW {published_name} AS {query}")
        return published_name

    def keep_for_session(self, name: str, df: DataFrame) -> DataFrame:
        """Register a DataFrame as a session-scoped temporary view, then cache and return it.

        No table is written. Lost partitions are recomputed, so the source data must not change.
        """
        df.createOrReplaceTempView(self._session_name(name))
        # Unpersist first: a stale cache of the same plan would miss newly arrived files.
        self._session_tables[name] = df.unpersist().persist()
        return df

    def reports(self, subject: str) -> Folder:
        """Return the directory for a model's or table's reports and artifacts."""
        encoded_subject = quote(subject, safe="").replace(".", "%2E") or "%"
        return Folder(self.spark, self.folder.locate(f"reports/{encoded_subject}"))

    @cached_property
    def _inputs(self) -> Folder:
        return Folder(self.spark, self._sources)

    def _in_sources(self, name: str) -> bool:
        return bool(self._sources) and self._inputs.exists(f"{name}.parquet")

    def _catalog_name(self, name: str) -> str:
        return f"{self._schema}.{name}" if self._schema else name

    def _published_name(self, name: str) -> str:
        return ".".join(map(quoted, filter(None, (self._schema, name))))

    def _session_name(self, name: str) -> str:
        return f"{self._schema}_{name}" if self._schema else name

    def _shared_name(self, table: str) -> str:
        return f"propenso_{hashlib.sha256(self.folder.locate(table).encode()).hexdigest()[:24]}"

    def _live_name(self, name: str) -> str:
        """Return a SQL reference that resolves to a table's or view's latest data at query time."""
        if name in self._session_tables:
            return quoted(self._session_name(name))
        if self.has_table(name):
            self.read(name).createOrReplaceGlobalTempView(self._shared_name(name))
            return f"global_temp.{self._shared_name(name)}"
        if view := self.folder.read_json(f"{name}/view.json"):
            table_refs = {
                key: self._live_name(table) for key, table in view["tables"].items()
            }
            return f"({view['query'].format(**table_refs)})"
        if self._in_sources(name):
            return (
                f"parquet.{quoted(escape_glob(self._inputs.locate(f'{name}.parquet')))}"
            )
        return self._catalog_name(name)

    def _follow(self, table: str) -> None:
        """Refresh a table's global temporary and published views to point to its latest version."""
        if self.spark.catalog.tableExists(f"global_temp.{self._shared_name(table)}"):
            self._live_name(table)
        if self.folder.exists(f"{table}/{_PUBLISHED_FILE}"):
            self.publish(table)


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a valid table or schema name: {name!r}")
    return name

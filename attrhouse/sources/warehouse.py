"""Warehouse layout: a directory of stored tables, plus quarantine tables for rejected rows.

Tables that must stay consistent, such as facts and the keys they reference, are rebuilt in a
separate directory and then published atomically through a single manifest::

    <root>/build-<token>/<table>/...
    <root>/_published-0000000002.json

Tables that are not part of a published build are stored directly under the root.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from attrhouse.model import TableSpec
from attrhouse.session import new_scratch_path
from attrhouse.sources.files import Folder
from attrhouse.sources.manifests import ManifestLog
from attrhouse.sources.tables import StoredTable

_QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``, on any file system accessible to the session.

    ``builds`` pins each table to a build. By default, tables resolve to their published build.
    """

    spark: SparkSession
    root: str
    builds: Mapping[str, str] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def exists(self) -> bool:
        """Return whether the warehouse directory exists."""
        return Folder(self.spark, self.root).exists()

    def pinned(self) -> "Warehouse":
        """Return a warehouse pinned to the current builds, for consistent reads across tables."""
        if self.builds is not None:
            return self
        return replace(self, builds=self._publications().latest()[1])

    def new_build(self) -> "Warehouse":
        """Create an empty, nested staging warehouse whose tables are hidden until ``publish``."""
        return Warehouse(self.spark, f"{self.root}/build-{uuid.uuid4().hex}", {})

    def publish(self, build: "Warehouse") -> None:
        """Atomically publish all tables of a ``new_build``, replacing those with the same name."""
        build_dir = Folder(self.spark, build.root)
        table_names = {*build_dir.find("*"), *build_dir.find(f"{_QUARANTINE}/*")} - {
            _QUARANTINE
        }
        version, builds = self._publications().latest()
        new_builds = dict.fromkeys(sorted(table_names), build.root.rsplit("/", 1)[1])
        self._publications().commit(version + 1, builds | new_builds)

    def obsolete_builds(self) -> list[str]:
        """List superseded and unpublished builds, for a retention job to delete between runs."""
        in_use = self.pinned().builds.values()
        build_dirs = Folder(self.spark, self.root).find("build-*")
        return [f"{self.root}/{name}" for name in build_dirs if name not in in_use]

    def table(self, spec: TableSpec | str) -> StoredTable:
        """Return a table by spec, or by name to take its schema from the data written to it.

        The table stays bound to the currently published build, even after a newer one is published.
        """
        spec = TableSpec(spec) if isinstance(spec, str) else spec
        build = self.pinned().builds.get(spec.name)
        parent_dir = f"{self.root}/{build}" if build else self.root
        return StoredTable(self.spark, f"{parent_dir}/{spec.name}", spec)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for the named input."""
        return self.table(f"{_QUARANTINE}/{name}")

    def set_aside(
        self, name: str, rejected_df: DataFrame, batch: str | None = None
    ) -> StoredTable:
        """Quarantine rejected rows, overwriting the table or appending them as a ``batch``."""
        # Rejected rows are sparse, so rebalance to avoid writing a tiny file per scan task.
        rebalanced_df = rejected_df.hint("rebalance")
        table = self.quarantine(name)
        return (
            table.append(rebalanced_df, batch=batch)
            if batch
            else table.overwrite(rebalanced_df)
        )

    def add_to_quarantine(self, name: str, rejected_df: DataFrame) -> StoredTable:
        """Append rejected rows to the quarantine table, deduplicating within and across runs."""
        table = self.quarantine(name)
        distinct_df = rejected_df.distinct()
        return table.append(
            distinct_df.subtract(table.read()) if table.exists() else distinct_df
        )

    def _publications(self) -> ManifestLog:
        return ManifestLog(Folder(self.spark, self.root), "published")

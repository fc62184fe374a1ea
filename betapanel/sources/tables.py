"""A folder of tables that are replaced atomically.

Plain Parquet overwrite deletes the old files before the new ones exist, so a
failed job leaves no table and a reader can see a half-written one. Here every
write goes to a fresh version folder; only after Spark has committed all of its
files is a one-row commit marker written next to it. Readers resolve the newest
marker, so they see either the old version or the new one, never a mix, and a
failed write leaves the previous version in place.

Layout under ``root``::

    <name>/data/<version>/part-*.parquet
    <name>/commits/<day>/<version>/part-*.json   version, part, path, rows

    _together/<day>/<version>+<name>+<name>/part-*.json   the same for several tables at once

Reading a table looks up the newest day's newest marker and reads that one only,
so it costs the same after any number of versions. Two tables may point at one
data folder, so that a checked stage becomes the next table without a copy.

A version is usually one data folder. A table written by parts (see
:meth:`TableStore.replace_parts`) lists one folder per part in its marker, so a
new version can replace some parts and point the others at the folders of the
previous version.

Superseded versions stay on storage for readers that still use them;
:meth:`TableStore.unused_folders` lists what can be removed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version string, part string, path string, rows bigint, table string"
_TOGETHER = "_together"


def _new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whichever storage it is on."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _listed(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    path, files = _hadoop_path(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


class TableStore:
    """Named tables under one root folder (a shared file system or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[str, tuple[str, int]] = {}

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, rows: int | None = None,
                cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """Publish ``df`` as the new content of table ``name`` and return it read back.

        ``rows`` may be given when the caller already counted the rows; it is
        stored in the commit marker for monitoring. ``cluster_by`` sorts each
        task's rows before writing (no shuffle), so Parquet min/max statistics
        let later filters on those columns skip row groups.
        """
        path = self.write(name, df, cluster_by)
        written = self.spark.read.parquet(path)
        if rows is None:
            rows = written.count()  # answered from Parquet footers
        self.point(name, path, rows)
        return written

    def write(self, name: str, df: DataFrame, cluster_by: tuple[str, ...] = ()) -> str:
        """Store ``df`` in a new data folder of ``name`` that no reader sees until a table points at it."""
        path = f"{self._table_dir(name)}/data/{_new_version()}"
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path

    def point(self, name: str, path: str, rows: int) -> None:
        """Make a stored data folder the content of table ``name``."""
        self._commit({name: [(None, path, int(rows))]}, _new_version())

    def point_together(self, tables: dict[str, tuple[str, int]]) -> None:
        """Make stored data folders (path, rows) the content of several tables in one step: all of them change, or none."""
        self._commit({name: [(None, path, int(rows))] for name, (path, rows) in tables.items()}, _new_version())

    def _commit(self, tables: dict[str, list[tuple[str | None, str, int]]], version: str) -> None:
        """Write one marker with the (part, path, rows) entries of each table."""
        marker = self.spark.range(0, 1, 1, 1).select(F.explode(F.array(*[
            F.struct(F.lit(version).alias("version"), F.lit(part).cast("string").alias("part"),
                     F.lit(path).alias("path"), F.lit(rows).cast("bigint").alias("rows"), F.lit(name).alias("table"))
            for name, entries in tables.items() for part, path, rows in entries])).alias("e")).select("e.*")
        one = next(iter(tables))
        folder = (f"{self._table_dir(one)}/commits/{version[:8]}/{version}" if len(tables) == 1
                  else f"{self.root}/{_TOGETHER}/{version[:8]}/{'+'.join([version, *tables])}")
        marker.write.mode("errorifexists").json(folder)
        for name, entries in tables.items():
            self._committed[name] = ([path for _, path, _ in entries], sum(r for _, _, r in entries))

    def _newest_marker(self, name: str) -> str | None:
        """Folder of the table's newest commit marker; only its day's markers are listed."""
        def newest(commits: str, wanted) -> tuple[str, str] | None:
            for day in sorted(_listed(self.spark, commits), reverse=True):
                for version in sorted(filter(wanted, _listed(self.spark, f"{commits}/{day}")), reverse=True):
                    marker = f"{commits}/{day}/{version}"
                    if any(file.startswith("part-") for file in _listed(self.spark, marker)):
                        return version, marker
            return None

        found = [newest(f"{self._table_dir(name)}/commits", lambda version: True),
                 newest(f"{self.root}/{_TOGETHER}", lambda version: name in version.split("+")[1:])]
        return max(filter(None, found), default=(None, None))[1]

    def _entries(self, name: str) -> list:
        """(part, path, rows) rows of the newest committed version."""
        marker = self._newest_marker(name)
        if not marker:
            return []
        rows = self.spark.read.schema(_COMMIT_SCHEMA).json(marker).filter(F.coalesce("table", F.lit(name)) == name)
        return rows.select("part", "path", "rows").collect()

    def unused_folders(self, older_than: _dt.timedelta = _dt.timedelta(days=7)) -> list[str]:
        """Data folders that no table's newest version points at, written longer ago than ``older_than``.

        Nothing is deleted here: the owner of the storage removes them, once no
        running job reads them any more.
        """
        tables = [name for name in _listed(self.spark, self.root) if name != _TOGETHER]
        used = [e["path"] for name in tables for e in self._entries(name)]
        limit = f"{_dt.datetime.now(_dt.timezone.utc) - older_than:%Y%m%dT%H%M%S%f}"
        stored = [f"{self._table_dir(name)}/data/{version}" for name in tables
                  for version in _listed(self.spark, f"{self._table_dir(name)}/data") if version < limit]
        in_use = {path.split("/data/")[0] + "/data/" + path.split("/data/")[-1].split("/")[0] for path in used}
        return sorted(set(stored) - in_use)

    def replace_parts(self, name: str, df: DataFrame, part_col: str, parts: list) -> DataFrame:
        """Publish a version in which the listed parts come from ``df`` and all others stay.

        ``df`` must hold only rows of ``parts`` (values of ``part_col``); each
        listed part is replaced whole. Untouched parts keep their folders, so
        the write costs the size of the touched parts, not of the table.
        """
        version = _new_version()
        path = f"{self._table_dir(name)}/data/{version}"
        df.write.mode("errorifexists").partitionBy(part_col).parquet(path)
        written = self.spark.read.parquet(path)
        counts = {str(r[0]): r[1] for r in written.groupBy(part_col).count().collect()}
        touched = {str(p) for p in parts}
        entries = [(r["part"], r["path"], r["rows"]) for r in self._entries(name) if r["part"] not in touched]
        entries += [(p, f"{path}/{part_col}={p}", counts[p]) for p in sorted(touched) if p in counts]
        self._commit({name: entries}, version)
        return self.read(name)

    def current_paths(self, name: str) -> list[str]:
        """Data folders of the newest committed version (empty if never written)."""
        return [r["path"] for r in self._entries(name)]

    def current_path(self, name: str) -> str | None:
        """The data folder of a table's newest version (None if never written).

        Tables written by parts have several folders; use :meth:`current_paths`.
        """
        paths = self.current_paths(name)
        return paths[0] if paths else None

    def ensure(self, name: str, schema) -> DataFrame:
        """Create ``name`` as an empty table of ``schema`` unless it already has a version."""
        if not self.exists(name):
            return self.replace(name, self.spark.createDataFrame([], schema), rows=0)
        return self.read(name)

    def register_views(self, names) -> None:
        """Expose the current version of each table as a temporary view for SQL users."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def exists(self, name: str) -> bool:
        return bool(self._entries(name))

    def read(self, name: str) -> DataFrame:
        paths = self.current_paths(name)
        if not paths:
            raise LookupError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*paths)

    def read_parts(self, name: str, parts) -> DataFrame | None:
        """Only the listed parts of a table written by parts; None when none of them exists."""
        wanted = {str(p) for p in parts}
        paths = [r["path"] for r in self._entries(name) if r["part"] in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def row_count(self, name: str) -> int:
        """Row count recorded when the current version was committed."""
        if name in self._committed:
            return self._committed[name][1]
        return int(sum(r["rows"] for r in self._entries(name)))


def default_store(spark: SparkSession, name: str = "betapanel") -> TableStore:
    """Store under the session's warehouse folder.

    ``spark.betapanel.warehouse`` overrides the location; otherwise tables live
    in ``<spark.sql.warehouse.dir>/<name>``, which a cluster points at shared
    storage.
    """
    root = spark.conf.get("spark.betapanel.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + name
    return TableStore(spark, root)


def stash(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()`` but computes the
    input only once (a reliable RDD checkpoint runs it twice unless it is
    cached first), and the stored copy is Parquet, so later filters and
    column selections are pushed into its scan. The folder comes from
    ``spark.checkpoint.dir``, which a cluster points at shared storage.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before stashing a stage")
    path = f"{base.rstrip('/')}/betapanel-stash/{_new_version()}"
    df.write.mode("errorifexists").parquet(path)
    _stashed.append(path)
    return spark.read.parquet(path)


#: Folders that this process stashed stages in.
_stashed: list[str] = []


def drop_stashes(spark: SparkSession) -> None:
    """Remove the stages stashed by this process; call it when no DataFrame that reads them is needed any more."""
    while _stashed:
        path, files = _hadoop_path(spark, _stashed.pop())
        files.delete(path, True)

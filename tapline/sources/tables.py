"""Table storage without a transactional table format.

A versioned table is a folder of complete versions, ``<root>/v=<n>/``. Each
version is written by an ordinary Spark write, whose commit creates the
``_SUCCESS`` file last; a version without it is ignored. Readers take the
greatest complete version, so they see either the old rows or the new ones,
never a mix, and a failed write leaves the previous version readable. Writing a
version again after a failure takes a new folder, ``v=<n>.<attempt>``, so what
the failed write left behind never stands in the way. Old versions and left-over
folders are kept; removing them is left to the storage's own retention.

A versioned table may carry a name: a catalog view, with a comment and
properties, that each write points at the new version.

Catalog helpers create databases and tables with comments and properties and
replace a table's rows in place.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_DIR = re.compile(r"^v=(\d+)(?:\.(\d+))?$")


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


class VersionedTable:
    """A folder of immutable table versions with an atomic switch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: list[str] | None = None,
        partition_by: list[str] | None = None,
        partition_copies: dict[str, str] | None = None,
        name: str | None = None,
        comment: str = "",
        properties: dict[str, str] | None = None,
    ):
        """``name`` is the catalog view that follows the current version.
        ``partition_copies`` maps partition folder columns to the data
        columns they copy; the copies are added on write and dropped on read,
        so values such as an empty string, which a partition folder cannot
        keep, read back exactly from the data files."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = columns
        self.partition_copies = partition_copies or {}
        self.partition_by = list(self.partition_copies) or (partition_by or [])
        self.name, self.comment, self.properties = name, comment, properties or {}

    def _folders(self) -> dict[int, list[str]]:
        """The folders of each version, complete or not."""
        fs, p = file_system(self.spark, self.root)
        found: dict[int, list[str]] = {}
        for status in fs.listStatus(p) if fs.exists(p) else ():
            m = VERSION_DIR.match(status.getPath().getName())
            if m and status.isDirectory():
                found.setdefault(int(m.group(1)), []).append(f"{self.root}/{m.group(0)}")
        return found

    def _complete(self) -> dict[int, str]:
        """The folder of each complete version."""
        done = {v: [p for p in sorted(paths) if _exists(self.spark, f"{p}/_SUCCESS")] for v, paths in self._folders().items()}
        return {v: paths[0] for v, paths in done.items() if paths}

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return sorted(self._complete())

    def current_path(self) -> str | None:
        complete = self._complete()
        return complete[max(complete)] if complete else None

    def read(self) -> DataFrame | None:
        """The current version, columns in table order (partition columns
        otherwise come back last)."""
        path = self.current_path()
        if path is None:
            return None
        df = self.spark.read.parquet(path)
        return df.select(*self.columns) if self.columns else df

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as the next version and return its path.

        With partition columns, rows are first clustered on them with a
        ``rebalance`` hint: adaptive execution then splits a partition value
        holding a large share of the rows over several tasks and files
        instead of sending it all to one task. ``version`` names the version
        explicitly (a writer that must be idempotent per step uses it).
        """
        out = df.select(*self.columns) if self.columns else df
        if self.partition_copies:
            out = out.select("*", *[F.col(src).alias(dst) for dst, src in self.partition_copies.items()])
        if self.partition_by:
            out = out.hint("rebalance", *self.partition_by)
        return self.save(out, version)

    def save(self, rows: DataFrame, version: int | None = None) -> str:
        """Write ``rows``, partition columns included and distributed as they are, and switch readers to them."""
        complete, folders = self.versions(), self._folders()
        if version is None:
            version = max(complete, default=0) + 1
        elif version in complete:
            raise ValueError(f"version {version} of {self.root} is written already")
        path = f"{self.root}/v={version:08d}"
        if version in folders:
            attempts = [int(p.rsplit(".", 1)[1]) if "." in p.rsplit("/", 1)[1] else 0 for p in folders[version]]
            path += f".{max(attempts) + 1:04d}"
        rows.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(path)
        if self.name:
            create_database(self.spark, self.name, self.root)
            point_view(self.spark, self.name, path, self.columns, self.comment, self.properties)
        return path


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files under ``path`` (marker files excluded)."""
    fs, p = file_system(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            n += 1
    return n


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, p = file_system(spark, path)
    return int(fs.getContentSummary(p).getLength())


def compact(table: VersionedTable, target_file_bytes: int = 128 * 1024 * 1024) -> str | None:
    """Rewrite the current version into fewer, larger files; rows unchanged.

    Every partition value gets one file per ``target_file_bytes`` of its data, and
    never more files than it had. One with many files is thus split over several
    tasks.
    """
    path = table.current_path()
    if path is None:
        return None
    size = -(-total_bytes(table.spark, path) // target_file_bytes)
    if not table.partition_by:
        return table.save(table.read().coalesce(max(1, min(count_files(table.spark, path), size))))
    keys = table.partition_by
    rows = table.spark.read.parquet(path)
    rows = rows.withColumns({k: F.col(k).cast("string") for k in keys})  # folder names carry no types
    files = rows.select(*keys, "_metadata.file_path", "_metadata.file_size").distinct()
    shares = files.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.least(F.count("*"), F.ceil(F.sum("file_size") / target_file_bytes)).alias("_files"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    dealt = rows.join(shares, same).withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.col("_files")))
    tasks = max(size, table.spark.sparkContext.defaultParallelism)
    return table.save(dealt.repartition(tasks, *keys, "_file").select(*rows.columns))


def ddl_columns(schema: T.StructType, comments: dict[str, str] | None = None) -> str:
    comments = comments or {}
    parts = []
    for f in schema.fields:
        c = f" COMMENT '{comments[f.name]}'" if f.name in comments else ""
        parts.append(f"`{f.name}` {f.dataType.simpleString()}{c}")
    return ", ".join(parts)


def ddl_properties(properties: dict[str, str]) -> str:
    return "TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database of a table or view ``name`` if it does not exist.

    It is placed beside ``location``, so nothing is created in the session's
    working directory.
    """
    if "." in name:
        parent, db = location.rstrip("/").rsplit("/", 1)[0], name.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{parent}/{db}.db'")


def bootstrap_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: list[str] | None = None,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    column_comments: dict[str, str] | None = None,
) -> None:
    """Create the database and the Parquet table if they do not exist."""
    create_database(spark, name, location)
    parts = [f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(schema, column_comments)}) USING parquet"]
    if partition_by:
        parts.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    parts.append(f"LOCATION '{location}'")
    if comment:
        parts.append(f"COMMENT '{comment}'")
    if properties:
        parts.append(ddl_properties(properties))
    spark.sql(" ".join(parts))


def point_view(
    spark: SparkSession, view: str, path: str, columns: list[str] | None = None, comment: str = "", properties: dict[str, str] | None = None
) -> None:
    """Make ``view`` read the table version at ``path`` (one catalog update)."""
    listed = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    described = f"COMMENT '{comment}' {ddl_properties(properties) if properties else ''}"
    spark.sql(f"CREATE OR REPLACE VIEW {view} {described} AS SELECT {listed} FROM parquet.`{path}`")


def replace_rows(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Replace all rows of an existing table, keeping its comment and properties."""
    view = f"_replace_{abs(hash(table))}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)

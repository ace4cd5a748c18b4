"""A warehouse of Parquet tables with atomic, versioned publishing.

Spark cannot overwrite a Parquet path it is reading from, and an overwrite
that fails half-way leaves nothing behind. So each write of a table goes to a
new version folder ``<root>/<table>/v=<n>/``; the job commit writes
``_SUCCESS`` last, and readers take the highest version that has it. A failed
write leaves an uncommitted folder that nobody reads, and the previous
version stays current. Tables may also be *seeded* from existing Parquet
paths, which are read in place until the first write.

A large table may be stored by calendar month. Its rows then lie in one folder
per month, and a version is a short list of months and their folders. A write
that changes a few months adds folders for those and lists the others as they
are, so it costs what it changes, is as atomic as any other write, and deletes
nothing that a running query may still read.

Besides the versioned tables, a warehouse holds append-only logs
(quarantined lines, failure cases) that take each row once, however often a
load is repeated.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from akindo.functions.keyed import literal_rows
from akindo.schema import TABLES, WAREHOUSE_TABLES, TableSpec

_VERSION = re.compile(r"^v=(\d+)$")

# The partition column of a table stored by month; rows without a date have no month.
MONTH = "stored_month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"

# What a version of such a table lists.
_MONTH_LIST = T.StructType([T.StructField("month", T.DateType()), T.StructField("month_folder", T.StringType())])


class _FileSystem:
    """The Hadoop file system behind a path, as Spark itself sees it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))


def shared_scratch(spark: SparkSession) -> str:
    """A folder every executor can reach: the session's checkpoint directory.

    On a cluster it must be configured (``spark.checkpoint.dir``). In local
    mode, when nothing is configured, a temporary folder is set up.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse runs")
    import tempfile

    folder = tempfile.mkdtemp(prefix="akindo-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh, empty folder under the shared scratch space for one run."""
    return f"{shared_scratch(spark)}/akindo-runs/{label}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: Mapping[str, str] | None = None,
        specs: Mapping[str, TableSpec] = TABLES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = dict(seed or {})
        self.specs = dict(specs)
        self._fs = _FileSystem(spark, self.root)
        # Versions never change, so the months of each are read once.
        self._months: dict[str, dict[dt.date | None, str] | None] = {}

    @classmethod
    def seeded_from(cls, spark: SparkSession, tables_dir: str, label: str = "run") -> Warehouse:
        """A new warehouse in shared scratch whose six tables start as those in ``tables_dir``.

        The given tables are read in place and never written.
        """
        seed = {spec.name: f"{tables_dir.rstrip('/')}/{spec.name}.parquet" for spec in WAREHOUSE_TABLES}
        return cls(spark, new_run_root(spark, label), seed)

    @classmethod
    def empty(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """A new warehouse in shared scratch with no tables."""
        return cls(spark, new_run_root(spark, label))

    # -- versions -------------------------------------------------------------

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        found = []
        for child in self._fs.children(self._table_dir(name)):
            m = _VERSION.match(child)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def _committed(self, name: str) -> int | None:
        for v in reversed(self._versions(name)):
            if self._fs.exists(f"{self._table_dir(name)}/v={v:08d}/_SUCCESS"):
                return v
        return None

    def current_path(self, name: str) -> str | None:
        """Where the current version of ``name`` lives, or ``None`` if it does not exist."""
        v = self._committed(name)
        if v is not None:
            return f"{self._table_dir(name)}/v={v:08d}"
        seed = self.seed.get(name)
        if seed is not None and self._fs.exists(seed):
            return seed
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def version(self, name: str) -> int | None:
        """The committed version number of ``name`` (``None`` while it is only seeded)."""
        return self._committed(name)

    # -- reads and writes -----------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``, columns in the declared order."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        months = self.months(name)
        if months is not None:
            return self._read_months(name, list(months.values()))
        df = self.spark.read.parquet(path)
        spec = self.specs.get(name)
        if spec is not None:
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        return df

    def _read_months(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.specs[name].schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else literal_rows(self.spark, [], schema)

    def months(self, name: str) -> dict[dt.date | None, str] | None:
        """The folder of each month of ``name``, or ``None`` if it isn't stored by month."""
        path = self.current_path(name)
        if path is None:
            return None
        if path not in self._months:
            df = self.spark.read.parquet(path)
            by_month = df.columns == _MONTH_LIST.names
            self._months[path] = {r["month"]: r["month_folder"] for r in df.collect()} if by_month else None
        return self._months[path]

    def read_months(self, name: str, months: Collection[dt.date | None]) -> DataFrame:
        """The rows of ``name`` in the given months; other months' files aren't opened."""
        stored = self.months(name)
        if stored is None:
            raise ValueError(f"table {name} is not stored by month")
        return self._read_months(name, [folder for month, folder in stored.items() if month in set(months)])

    def stored_schema(self, name: str) -> T.StructType:
        """The columns of ``name`` as its files hold them, before any cast to the declared types."""
        return self.spark.read.parquet(*((self.months(name) or {}).values() or [self.current_path(name)])).schema

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version of ``name`` and return the table read back.

        ``df`` may be computed from the current version: that version stays
        untouched until the new one is committed.
        """
        spec = self.specs.get(name)
        if spec is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        self._publish(name, df)
        return self.read(name)

    def _publish(self, name: str, df: DataFrame) -> None:
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        df.write.mode("errorifexists").parquet(f"{self._table_dir(name)}/v={nxt:08d}")

    def write_months(
        self, name: str, df: DataFrame, date_column: str, months: Collection[dt.date | None] | None = None
    ) -> DataFrame:
        """Publish ``df`` as the rows of ``months`` of a table stored by month; return the whole table.

        ``df`` replaces all rows of those months, and one without rows leaves the
        table. The files of all other months stay as they are. Without ``months``,
        ``df`` replaces the whole table, however that was stored.
        """
        kept = {} if months is None else self.months(name)
        if kept is None:
            raise ValueError(f"table {name} is not stored by month")
        kept = {month: folder for month, folder in kept.items() if months is not None and month not in set(months)}
        fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.specs[name].schema.fields]
        folder = f"{self._table_dir(name)}/months/{uuid.uuid4().hex}"
        (
            df.select(*fields, F.trunc(date_column, "month").alias(MONTH))
            # Few files for each month; a month that is too large for one task is split.
            .hint("rebalance", MONTH)
            .write.partitionBy(MONTH)
            .parquet(folder)
        )
        for child in self._fs.children(folder):
            value = child.removeprefix(f"{MONTH}=")
            kept[None if value == _NO_MONTH else dt.date.fromisoformat(value)] = f"{folder}/{child}"
        self._publish(name, literal_rows(self.spark, list(kept.items()), _MONTH_LIST))
        return self.read(name)

    def create_if_absent(self, spec: TableSpec) -> bool:
        """Create ``spec`` as an empty table when it does not exist; True if created."""
        if self.exists(spec.name):
            return False
        self.specs.setdefault(spec.name, spec)
        self.write(spec.name, literal_rows(self.spark, [], spec.schema))
        return True

    # -- partitioned logs -----------------------------------------------------

    def log_path(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def append_missing(self, name: str, df: DataFrame, key_column: str, partition: Column) -> None:
        """Append to log ``name`` the rows of ``df`` that it doesn't hold yet, counting repeated rows.

        ``key_column`` (a day, a file) names the logged rows to compare with.
        A rerun adds nothing, a later delivery adds its own rows, and a rerun
        after a write that died half-way adds just the rest.
        """
        logged = self.read_log(name)
        if logged is not None:
            same_keys = logged.join(df.select(key_column).distinct(), key_column, "left_semi")
            df = df.exceptAll(same_keys.select(*df.columns))
        (
            df.withColumn("log_partition", partition)
            # Few files for each partition, however many tasks hold rows of it.
            .hint("rebalance", "log_partition")
            .write.mode("append")
            .partitionBy("log_partition")
            .parquet(self.log_path(name))
        )

    def read_log(self, name: str) -> DataFrame | None:
        path = self.log_path(name)
        # A log that only got appends without rows has no partition and no schema yet.
        if not self._fs.children(path):
            return None
        return self.spark.read.parquet(path)

"""Warehouse tables in the session catalog.

Each load writes a new version table (``<table>__v<version>``) and then
repoints a view named after the table, so a load that fails part-way leaves
readers on the previous version. Appends of delivered batches go to a table
partitioned by batch with dynamic partition overwrite: writing a batch again
replaces it rather than adding it twice.

Tables that must change together, such as a star's dimensions and fact, are kept
with one partition per build. Their views read the build that the last row of the
publication table names, so adding that one row switches all of them at once.

Several runs may add rows to one table at the same time, such as to the load log:
each write has a folder of its own below the table's, so none meets the unfinished
files of another.

Tables lie in folders named after them. A session whose catalog has forgotten one
finds it there again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = (
    "run_id string, layer string, table_name string, status string, rows_written bigint, "
    "duration_seconds bigint, error_message string, logged_at timestamp"
)


VERSION_PROPERTY = "starlayer.version"

BUILD_COLUMN = "build_id"
PUBLICATIONS = "publications"
PUBLICATION_SCHEMA = (
    "run_number int, batch string, build_id string, previous_build_id string, published_at timestamp, "
    "customer_rows bigint, product_rows bigint, sales_rows bigint"
)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S") + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class TableStore:
    """Layer namespaces ``<prefix>bronze``, ``<prefix>silver``, ... in the
    session catalog."""

    spark: SparkSession
    prefix: str = ""

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> TableStore:
        """A store of its own for the warehouse built from ``source_dir``."""
        digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, f"wh_{digest}_")

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)}")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def folder(self, layer: str, table: str) -> str:
        self.ensure_layer(layer)
        return f"{self.spark.catalog.getDatabase(self.namespace(layer)).locationUri.rstrip('/')}/{table.lower()}"

    def known(self, layer: str, table: str) -> bool:
        """Whether a written table can be read. One that an earlier session
        left in its folder is added to this session's catalog again."""
        if self.exists(layer, table):
            return True
        target, folder = self.name(layer, table), self.folder(layer, table)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return False
        try:
            self.spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{folder}'")
        except AnalysisException:
            return False  # A partitioned table without rows leaves no schema behind.
        if any(c.isPartition for c in self.spark.catalog.listColumns(target)):
            self.spark.sql(f"MSCK REPAIR TABLE {target}")
        return True

    # full refresh
    def write_version(
        self, df: DataFrame, layer: str, table: str, version: str, bucket_by: tuple[int, str] | None = None, shared: bool = False
    ) -> int:
        """Writes ``df`` as a new version of ``table`` and returns its row
        count, observed during the write. Nothing is published yet. With
        ``bucket_by = (buckets, column)`` the table is bucketed and sorted on
        that column, so joins and aggregations on it by readers of tables
        bucketed the same way need no shuffle. A ``shared`` table keeps all its
        versions as builds, for :meth:`publish_build`."""
        observed = Observation(f"rows_{uuid.uuid4().hex}")
        if bucket_by:
            # Hash partitioning uses the bucket hash: one file per bucket.
            df = df.repartition(bucket_by[0], bucket_by[1])
        df = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        if shared:
            self._write_partitions(df.withColumn(BUILD_COLUMN, F.lit(version)), layer, f"{table}__builds", BUILD_COLUMN, bucket_by)
        else:
            self._create(df, layer, f"{table}__v{version}", bucket_by)
        return int(observed.get["rows"])

    def _create(self, df: DataFrame, layer: str, table: str, bucket_by: tuple[int, str] | None) -> None:
        # A version is named after its run: what its folder holds was left when this run stopped.
        writer = df.write.format("parquet").mode("overwrite").option("path", self.folder(layer, table))
        if bucket_by:
            writer = writer.bucketBy(*bucket_by).sortBy(bucket_by[1])
        writer.saveAsTable(self.name(layer, table))

    def _write_partitions(self, df: DataFrame, layer: str, table: str, partition: str, bucket_by: tuple[int, str] | None = None) -> None:
        """Replaces the partitions present in ``df``. A table's buckets are
        settled when it is first written."""
        target = self.name(layer, table)
        if not self.known(layer, table):
            # Defined before it is written: this way of writing leaves other runs' partitions alone.
            columns = ", ".join(f"`{name}` {kind}" for name, kind in sorted(df.dtypes, key=lambda c: c[0] == partition))
            buckets = f"CLUSTERED BY ({bucket_by[1]}) SORTED BY ({bucket_by[1]}) INTO {bucket_by[0]} BUCKETS" if bucket_by else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({columns}) USING parquet PARTITIONED BY ({partition}) {buckets} LOCATION '{self.folder(layer, table)}'")
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            df.select(*self.spark.table(target).columns).write.insertInto(target, overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def publish(self, layer: str, table: str, version: str, extra_sources: Sequence[str] = ()) -> None:
        """Points the view ``table`` at a written version, plus any appended
        delivery tables whose rows belong to it."""
        source = self.name(layer, f"{table}__v{version}")
        columns = ", ".join(f"`{c}`" for c in self.spark.table(source).columns)
        parts = [f"SELECT {columns} FROM {source}"]
        parts += [f"SELECT {columns} FROM {s}" for s in extra_sources if self.spark.catalog.tableExists(s)]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, table)} TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}') AS "
            + " UNION ALL ".join(parts)
        )

    def version(self, layer: str, table: str) -> str:
        """The version a published table shows."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)} ('{VERSION_PROPERTY}')").head()["value"]

    # builds of several tables
    def build(self, layer: str, table: str, build: str) -> DataFrame:
        """One build of a shared table, published or not."""
        return self.table(layer, f"{table}__builds").where(F.col(BUILD_COLUMN) == build).drop(BUILD_COLUMN)

    def publications(self, layer: str) -> DataFrame:
        """All builds published so far, in order of ``run_number``."""
        self.open_appended(layer, PUBLICATIONS, PUBLICATION_SCHEMA)
        return self.table(layer, PUBLICATIONS)

    def publish_build(self, layer: str, tables: Sequence[str], build: str, rows: Sequence[int], batch: str | None = None) -> None:
        """Switches the views of ``tables`` together to ``build``. Publishing a
        build again changes nothing."""
        last = self.publications(layer).orderBy(F.desc("run_number")).limit(1).collect()
        for table in tables:
            if not self.exists(layer, table) and self.known(layer, f"{table}__builds"):
                columns = ", ".join(f"`{c}`" for c in self.table(layer, f"{table}__builds").columns if c != BUILD_COLUMN)
                current = f"SELECT {BUILD_COLUMN} FROM {self.name(layer, PUBLICATIONS)} ORDER BY run_number DESC LIMIT 1"
                self.spark.sql(
                    f"CREATE VIEW {self.name(layer, table)} AS SELECT {columns} FROM {self.name(layer, f'{table}__builds')} WHERE {BUILD_COLUMN} = ({current})"
                )
        if self.publications(layer).where(F.col(BUILD_COLUMN) == build).isEmpty():
            number, previous = (last[0]["run_number"], last[0][BUILD_COLUMN]) if last else (0, None)
            now = dt.datetime.now(dt.timezone.utc)
            row = [(number + 1, batch, build, previous, max(now, last[0]["published_at"].astimezone(dt.timezone.utc)) if last else now, *rows)]
            self.append_rows(self.spark.createDataFrame(row, PUBLICATION_SCHEMA).coalesce(1), layer, PUBLICATIONS)

    # batch appends
    def write_batches(self, df: DataFrame, layer: str, table: str, batch_col: str) -> int:
        """Writes the batches present in ``df`` into ``table`` (partitioned by
        ``batch_col``), replacing any earlier copy of the same batches."""
        observed = Observation(f"rows_{uuid.uuid4().hex}")
        self._write_partitions(df.observe(observed, F.count(F.lit(1)).alias("rows")), layer, table, batch_col)
        return int(observed.get.get("rows", 0))

    def open_appended(self, layer: str, table: str, schema: str) -> None:
        """Makes a table of appended rows known to this session's catalog, with
        all rows that any session has written to its folder by now."""
        target = self.name(layer, table)
        if not self.exists(layer, table):
            folder = self.folder(layer, table)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({schema}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
        self.spark.catalog.refreshTable(target)

    def append_rows(self, df: DataFrame, layer: str, table: str) -> None:
        df.write.parquet(f"{self.folder(layer, table)}/rows-{uuid.uuid4().hex}")
        self.open_appended(layer, table, ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes))

    # load log
    def log_table(self) -> str:
        return self.name("audit", "load_log")

    def open_log(self) -> None:
        """Makes the load log known to this session's catalog, with the rows
        earlier sessions wrote to its folder."""
        self.open_appended("audit", "load_log", LOG_SCHEMA)

    def log(self, run_id: str, layer: str, table: str, status: str, rows: int | None, seconds: float, error: str | None) -> None:
        row = [(run_id, layer, table, status, rows, max(0, int(seconds)), error, dt.datetime.now(dt.timezone.utc))]
        self.append_rows(self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1), "audit", "load_log")

    def last_version(self, layer: str, table: str) -> str | None:
        """The version of ``table`` that was loaded last, if it can be read."""
        self.open_log()
        loaded = (F.col("layer") == layer) & (F.col("table_name") == table) & (F.col("status") == "succeeded")
        last = self.spark.table(self.log_table()).where(loaded).orderBy(F.desc("logged_at")).limit(1).collect()
        return last[0]["run_id"] if last and self.known(layer, f"{table}__v{last[0]['run_id']}") else None

    def succeeded(self, run_id: str) -> set[tuple[str, str]]:
        """(layer, table) loads already done in a run, for resuming it."""
        self.open_log()
        done = (
            self.spark.table(self.log_table())
            .where((F.col("run_id") == run_id) & (F.col("status") == "succeeded"))
            .select("layer", "table_name")
            .collect()
        )
        return {(r[0], r[1]) for r in done}

    def written_rows(self, run_id: str) -> dict[tuple[str, str], int]:
        self.open_log()
        done = (
            self.spark.table(self.log_table())
            .where((F.col("run_id") == run_id) & (F.col("status") == "succeeded"))
            .select("layer", "table_name", "rows_written")
            .collect()
        )
        return {(r[0], r[1]): r[2] for r in done}

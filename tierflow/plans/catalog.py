"""Layers, table definitions, staged overwrites and durable progress marks.

Tables are Parquet tables at explicit locations under one root folder, registered in the
session catalog. Spark cannot overwrite a table that the same query reads, and a Parquet
overwrite is not atomic. So :meth:`Lakehouse.replace` first writes the next state to the table's one
staging folder, marks it as complete, and then overwrites the table from there. If that is
interrupted, :meth:`Lakehouse.repair` repeats it from the staged copy. Each table has one staging folder, so
a new state always takes the place of the copy before it.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tierflow import schemas as S
from tierflow.functions import decode_partition, encode_partition


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: T.StructType
    partitioned_by: tuple[str, ...] = ()
    with_origin: bool = False  # whether the landing file of each row is stored too, as ORIGIN

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def stored(self) -> T.StructType:
        """All columns on disk."""
        return _with(self.schema, T.StructType([T.StructField(ORIGIN, T.StringType())])) if self.with_origin else self.schema


ORIGIN = "source_file"
# Bronze tables carry lineage columns after the declared ones: the landing file, the record's
# position in it (or its landing record id), so "last record of the file" survives, and the
# time of the batch it came with, where batches are loaded from landing tables.
LINEAGE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_record", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
    ]
)
# All batches that a dimension has taken so far, each in its own partition: batch is batch_time
# in microseconds.
BATCH = T.StructType([*LINEAGE.fields[1:], T.StructField("batch", T.LongType())])


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for one block, put back afterwards."""
    old = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def _with(schema: T.StructType, more: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + list(more.fields))


TABLES = {
    "bronze.products": TableSpec("bronze", "products", _with(S.BRONZE_PRODUCTS, LINEAGE)),
    "bronze.customers": TableSpec("bronze", "customers", _with(S.BRONZE_CUSTOMERS, LINEAGE)),
    "bronze.orders": TableSpec("bronze", "orders", S.BRONZE_ORDERS, (ORIGIN,), True),
    "bronze.product_batches": TableSpec("bronze", "product_batches", _with(S.BRONZE_PRODUCTS, BATCH), ("batch",)),
    "bronze.customer_batches": TableSpec("bronze", "customer_batches", _with(S.BRONZE_CUSTOMERS, BATCH), ("batch",)),
    "silver.products": TableSpec("silver", "products", S.SILVER_PRODUCTS, ("category",)),
    "silver.customers": TableSpec("silver", "customers", S.SILVER_CUSTOMERS, ("region",)),
    "silver.orders_information": TableSpec("silver", "orders_information", S.SILVER_ORDERS, ("order_date",), True),
    "gold.profit_agg": TableSpec("gold", "profit_agg", S.GOLD_PROFIT, ("year",)),
}

# Lookup tables of up to this many bytes on disk are sent to every task.
LOOKUP_BYTES = 100_000_000

# A task that meets up to this many partitions writes its rows as they come; with more, it sorts the rest first.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

MARK_SCHEMA = "step string, name string, state string, marked_at timestamp"


class Lakehouse:
    """The three layers under ``root``, bound to the session catalog.

    ``layout`` overrides a table's partition columns (``()`` for none), for example to turn
    daily partitioning of the fact off where days are too small to deserve their own files.
    """

    def __init__(self, spark: SparkSession, root: str, layout: dict[str, tuple[str, ...]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {
            name: replace(s, partitioned_by=tuple((layout or {}).get(name, s.partitioned_by)))
            for name, s in TABLES.items()
        }

    # ---- layout -------------------------------------------------------------------------
    def location(self, table: str) -> str:
        spec = self.specs[table]
        return f"{self.root}/{spec.layer}/{spec.name}"

    def create_layers(self) -> None:
        """Create the bronze, silver and gold namespaces if absent."""
        for layer in ("bronze", "silver", "gold"):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")

    def _registered(self, table: str) -> dict[str, str]:
        """Location and type of a table that the catalog knows; empty if it doesn't."""
        if not self.spark.catalog.tableExists(table):
            return {}
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name in ('Location', 'Type')").collect()
        return {r["col_name"]: r["data_type"] for r in rows}

    def create_tables(self) -> None:
        """Create the tables if absent, at this root's locations, and finish interrupted overwrites.

        A name bound to another root is re-bound, which touches no data. A managed table of
        the same name belongs to someone else and would lose its data, so it is an error.
        Partitions already on disk are recovered, so a new session sees earlier history instead of an empty table.
        """
        self.create_layers()
        for name, spec in self.specs.items():
            loc = self.location(name)
            current = self._registered(name)
            if current and current["Location"].rstrip("/").removeprefix("file:") != loc.removeprefix("file:"):
                if current["Type"] != "EXTERNAL":
                    raise ValueError(f"{name} already exists as a managed table; rename it or use another catalog")
                self.spark.sql(f"DROP TABLE {name}")
                current = {}
            if not current:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.stored.fields)
                part = f" PARTITIONED BY ({', '.join(spec.partitioned_by)})" if spec.partitioned_by else ""
                self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{loc}'")
                if spec.partitioned_by:
                    self._recover_partitions(name)
        self.repair()

    def _recover_partitions(self, table: str) -> None:
        try:
            self.spark.catalog.recoverPartitions(table)
        except Exception as err:  # a new table has no folder yet, hence nothing to recover
            if "FileNotFoundException" not in str(err):
                raise

    # ---- reads ----------------------------------------------------------------------------
    def read(self, table: str, origin: bool = False) -> DataFrame:
        """The table in its declared column order, on request with the landing file of each row."""
        if table not in self.specs or not self.spark.catalog.tableExists(table):
            raise LookupError(f"table {table} does not exist; run create_tables first")
        spec = self.specs[table]
        columns = (spec.stored if origin else spec.schema).fieldNames()
        coded = self._coded(table)
        return self.spark.table(table).select(*[decode_partition(c).alias(c) if c in coded else F.col(c) for c in columns])

    def is_small(self, table: str) -> bool:
        """Whether the files of a table are small enough to send them to every task."""
        self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")  # only lists the files
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Statistics'").first()
        return found is not None and int(found["data_type"].split()[0]) <= LOOKUP_BYTES

    def lookup(self, table: str) -> DataFrame:
        """The table for joins with order lines, which need no shuffle while it is small.

        Spark doesn't know the size of a partitioned table and would shuffle and sort the lines for it.
        """
        return F.broadcast(self.read(table)) if self.is_small(table) else self.read(table)

    def _coded(self, table: str) -> list[str]:
        """The text columns that the table is partitioned by."""
        spec = self.specs[table]
        return [c for c in spec.partitioned_by if isinstance(spec.stored[c].dataType, T.StringType)]

    # ---- writes ---------------------------------------------------------------------------
    def _complete(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` with a NULL origin where the table stores one and ``df`` has none. Other columns must match."""
        spec = self.specs[table]
        if spec.with_origin and ORIGIN not in df.columns:
            df = df.withColumn(ORIGIN, F.lit(None).cast("string"))
        want, have = spec.stored.fieldNames(), df.columns
        if sorted(want) != sorted(have):
            raise ValueError(f"columns of {table} are {want}, got {have}")
        return df

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        spec = self.specs[table]
        want = spec.stored.fieldNames()
        df = self._complete(table, df)
        # insertInto is positional with partition columns last, as the catalog stores them.
        order = [c for c in want if c not in spec.partitioned_by] + list(spec.partitioned_by)
        typed = {c: F.col(c).cast(spec.stored[c].dataType) for c in order}
        typed |= {c: encode_partition(typed[c]) for c in self._coded(table)}
        return df.select(*[value.alias(c) for c, value in typed.items()])

    def replace(
        self, table: str, df: DataFrame, partitions_only: bool = False, covering: Iterable = (), in_place: bool = False
    ) -> None:
        """Overwrite ``table`` with ``df``, which may read the table itself.

        An interruption at any point leaves either the old rows or a complete staged copy, from which :meth:`repair`
        finishes. ``partitions_only`` replaces just the partitions present in ``df``. Of the partition values in
        ``covering``, those that ``df`` has no rows for are emptied afterwards; :meth:`repair` doesn't do that.
        ``in_place`` tells that each task of ``df`` has rows of few partitions, such as rows in the order of the
        table's files, so that they need no shuffle.
        """
        df = self._complete(table, df)
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in self.specs[table].stored.fields])
        typed.write.mode("overwrite").parquet(self._staging(table))
        self.mark("publish", {table: "partitions" if partitions_only else "table"})
        self._publish(table, partitions_only, in_place)
        if partitions_only and covering:
            self.empty(table, set(covering) - self._values(self._staged(table), table))

    def _staging(self, table: str) -> str:
        return f"{self.root}/_staging/{table}"

    def _staged(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.specs[table].stored).parquet(self._staging(table))

    def _values(self, rows: DataFrame, table: str) -> set:
        """The values that ``rows`` have in the table's one partition column."""
        return {r[0] for r in rows.select(*self.specs[table].partitioned_by).distinct().collect()}

    def empty(self, table: str, values: Iterable) -> None:
        """Remove all rows whose partition column has one of ``values``, a partition at a time.

        Spark can't name the partition of NULL in such a statement, so for NULL the other rows are written again.
        """
        spec = self.specs[table]
        (column,) = spec.partitioned_by
        others = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spec.stored.fields if f.name != column)
        for value in values:
            if value is None:
                rows = self.read(table, origin=True)
                self.replace(table, rows.where(rows[column].isNotNull()))
                continue
            if column in self._coded(table):
                value = self.spark.range(1).select(encode_partition(F.lit(value).cast("string"))).first()[0]
            text = str(value).replace("\\", "\\\\").replace("'", "\\'")
            with self._overwrite_mode("static"):
                self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{text}') SELECT {others} WHERE false")
        self.spark.catalog.refreshTable(table)

    def _publish(self, table: str, partitions_only: bool, in_place: bool = False) -> None:
        self.overwrite(table, self._staged(table), partitions_only, in_place)
        self.mark("publish", {table: "done"})

    def repair(self) -> None:
        """Finish overwrites that were interrupted after their staged copy was complete."""
        for table, state in self.marks("publish").items():
            if state != "done":
                self._publish(table, state == "partitions")

    def overwrite(self, table: str, df: DataFrame, partitions_only: bool = False, in_place: bool = False) -> None:
        """Overwrite ``table`` with ``df``, which must not read it, without a staged copy.

        If interrupted, it has to be repeated from its input. For ``in_place`` see :meth:`replace`.
        """
        spec = self.specs[table]
        layout = [c for c in spec.partitioned_by]
        aligned = self._aligned(table, df)
        if layout and not in_place:
            # Cluster rows by the partition columns so each value gets few files. A rebalance
            # lets adaptive execution split a value holding a large share of the rows over
            # several tasks and merge small ones, without an extra sampling pass.
            aligned = aligned.hint("rebalance", *layout)
        mode = "dynamic" if partitions_only else "static"
        with self._overwrite_mode(mode), settings(self.spark, OPEN_FILES):
            aligned.write.insertInto(table, overwrite=True)
        # Rows of a stream belong to a session of their own, whose writes this one doesn't notice.
        self.spark.catalog.refreshTable(table)

    def append(self, table: str, df: DataFrame) -> None:
        self._aligned(table, df).write.insertInto(table, overwrite=False)
        self.spark.catalog.refreshTable(table)

    def _overwrite_mode(self, mode: str):
        return settings(self.spark, {"spark.sql.sources.partitionOverwriteMode": mode})

    # ---- progress marks -------------------------------------------------------------------
    def _marks_path(self) -> str:
        return f"{self.root}/_control/marks"

    def marks(self, step: str) -> dict[str, str]:
        """The latest state of everything marked under ``step`` (tables, batches or runs)."""
        try:
            marks = self.spark.read.schema(MARK_SCHEMA).parquet(self._marks_path())
        except AnalysisException:  # nothing has been marked yet
            return {}
        latest = marks.where(F.col("step") == step).groupBy("name").agg(F.max_by("state", "marked_at").alias("state"))
        return {r["name"]: r["state"] for r in latest.collect()}

    def mark(self, step: str, states: dict[str, str]) -> None:
        # Literals, so that no Python worker has to start for a row or two.
        pairs = [F.struct(F.lit(n).cast("string").alias("name"), F.lit(s).alias("state")) for n, s in states.items()]
        rows = self.spark.range(1).select(F.lit(step).alias("step"), F.inline(F.array(*pairs)))
        rows.withColumn("marked_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self._marks_path())

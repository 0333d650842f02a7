"""Sinks for micro-batches: tables, databases, per-partition writers, previews, fan-out.

- ``TableSink`` appends a batch to a Parquet table (at-least-once: a replayed batch appends
  again, as a plain database insert would).
- ``IdempotentTableSink`` gives each batch a part of the table of its own; a replayed batch
  replaces what it wrote before, so each batch's rows land exactly once.
- ``JdbcSink`` appends through Spark's JDBC writer: values are bound in prepared
  statements, never spliced into SQL, and credentials come from the caller.
- ``PartitionWriterSink`` hands each non-empty partition's rows to a caller's writer on
  the executors.
- ``preview`` prints up to ``n`` rows of a batch; ``fan_out`` writes one computed batch to
  several sinks in order, computing it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from rivulet.streaming.shipping import ship_package_code


def _rebalanced(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write, so each table
    partition gets few files; adaptive execution splits a hot partition value across
    several tasks and merges small ones."""
    return batch.hint("rebalance", *columns)


class BatchSink(Protocol):
    def write(self, batch: DataFrame, batch_id: int) -> None: ...


def read_if_written(
    reader: DataFrameReader, path: str, schema: str | StructType, file_format: str = "parquet"
) -> DataFrame:
    """The files under ``path`` read with ``schema``; no rows while the path does not exist."""
    try:
        return reader.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return SparkSession.active().createDataFrame([], schema)


class TableSink:
    """Append each batch to the Parquet table at ``path``; empty batches write nothing."""

    def __init__(self, path: str, partition_by: Sequence[str] = ()):
        self.path = path
        self.partition_by = list(partition_by)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if self.partition_by:
            writer = _rebalanced(batch, self.partition_by).write.mode("append")
            writer = writer.partitionBy(*self.partition_by)
        else:
            writer = batch.write.mode("append")
        writer.parquet(self.path)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The table's rows; an empty DataFrame of ``schema`` when nothing was written yet."""
        if schema is None:
            return spark.read.parquet(self.path)
        return read_if_written(spark.read, self.path, schema)


_BATCH = "query_id STRING, batch_id BIGINT"


class IdempotentTableSink:
    """Write each batch exactly once into the table at ``path``, even when it is replayed.

    A batch's rows are the partition ``(partition_by..., query_id, batch_id)``, which a replay
    replaces. With ``partition_by`` a replay must touch the same values of these columns, as it
    does when it reads the same input. Columns of the batch called query_id or batch_id are
    taken from the sink and the batch number instead.
    """

    def __init__(self, path: str, query_id: str, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.query_id = query_id
        self.partition_by = list(partition_by)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("query_id", "batch_id")
        if not self.partition_by:
            # The stream's checkpoint says which batches are complete, so no marker file is needed.
            writer = rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            writer.parquet(f"{self.path}/{self._folder(batch_id)}")
            return
        (
            _rebalanced(rows, self.partition_by)
            .withColumn("query_id", F.lit(self.query_id))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, "query_id", "batch_id")
            .parquet(self.path)
        )

    def _folder(self, batch_id: int) -> str:
        return f"query_id={quote(self.query_id, safe='')}/batch_id={int(batch_id)}"

    def written(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write ``batch`` and return its rows as stored, so that further sinks do not compute it again.

        For small batches this is faster than ``fan_out``, whose cached rows keep one partition
        for every shuffle partition. Only for tables without ``partition_by``.
        """
        self.write(batch, batch_id)
        stored = batch.drop("query_id", "batch_id").schema
        return batch.sparkSession.read.schema(stored).parquet(f"{self.path}/{self._folder(batch_id)}")

    def read(self, spark: SparkSession, schema: str | None = None, folders: Sequence[str] = ()) -> DataFrame:
        """The table's rows with ``query_id`` and ``batch_id``.

        With ``schema`` the columns have its types, also where folder names look like another
        type, and a table that was never written has no rows. Then ``folders`` may name the
        partition folders to open, such as ``topic=a/partition=1``, so that no others are listed.
        """
        if schema is None:
            return spark.read.parquet(self.path)
        columns = [f for f in StructType.fromDDL(schema) if f.name not in ("query_id", "batch_id")]
        path = f"{self.path}/{{{','.join(folders)}}}" if folders else self.path
        reader = spark.read.option("basePath", self.path)
        return read_if_written(reader, path, StructType([*columns, *StructType.fromDDL(_BATCH)]))


class AlternatingSnapshots:
    """The latest version of a table that every batch replaces as a whole.

    Two folders take turns, so a batch that fails while it writes leaves the version before it
    untouched for its replay, and nothing older is kept.
    """

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        stamped = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        stamped.write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; no rows before the first."""
        rows = read_if_written(spark.read, f"{self.path}/{(batch_id - 1) % 2}", f"{self.schema}, batch_id BIGINT")
        return rows.where(F.col("batch_id") == batch_id - 1).drop("batch_id")

    def latest(self, spark: SparkSession) -> DataFrame:
        rows = read_if_written(
            spark.read.option("recursiveFileLookup", "true"), self.path, f"{self.schema}, batch_id BIGINT"
        )
        return rows.where(F.col("batch_id") == rows.agg(F.max("batch_id")).scalar()).drop("batch_id")


class JdbcSink:
    """Append batches to a database table with Spark's JDBC writer.

    ``user`` and ``password`` come from the caller. Rows are sent as bound parameters of a
    prepared ``INSERT`` in groups of ``batch_size``; empty partitions open no connection.
    """

    def __init__(
        self,
        url: str,
        table: str,
        user: str | None = None,
        password: str | None = None,
        driver: str | None = None,
        batch_size: int = 1000,
        num_partitions: int | None = None,
        column_types: str | None = None,
    ):
        self.url = url
        self.table = table
        self.properties = {"batchsize": str(batch_size)}
        if user is not None:
            self.properties["user"] = user
        if password is not None:
            self.properties["password"] = password
        if driver:
            self.properties["driver"] = driver
        if num_partitions:
            self.properties["numPartitions"] = str(num_partitions)
        if column_types:
            self.properties["createTableColumnTypes"] = column_types

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.jdbc(self.url, self.table, mode="append", properties=self.properties)


class PartitionWriter(Protocol):
    """A writer for one partition of one batch: opened lazily, fed rows, then closed."""

    def open(self, partition_id: int, batch_id: int) -> None: ...

    def process(self, row: Row) -> None: ...

    def close(self, error: BaseException | None) -> None: ...


class PartitionWriterSink:
    """Run ``make_writer()`` once per non-empty partition of each batch, on the executors.

    The writer is opened when the partition's first row arrives, so empty partitions open
    nothing; it is always closed, with the error if one occurred. A batch replayed after a
    failure is handed over again (at least once).
    """

    def __init__(self, make_writer: Callable[[], PartitionWriter]):
        self.make_writer = make_writer

    def write(self, batch: DataFrame, batch_id: int) -> None:
        ship_package_code()
        make_writer = self.make_writer

        def run_partition(rows: Iterator[Row]) -> None:
            from pyspark import TaskContext

            first = next(rows, None)
            if first is None:
                return
            writer = make_writer()
            writer.open(TaskContext.get().partitionId(), batch_id)
            error = None
            try:
                writer.process(first)
                for row in rows:
                    writer.process(row)
            except BaseException as exc:
                error = exc
                raise
            finally:
                writer.close(error)

        batch.foreachPartition(run_partition)


def preview(batch: DataFrame, batch_id: int, n: int = 10, order: Sequence[str] = ()) -> None:
    """Print up to ``n`` rows of a batch under a batch header (no order unless given)."""
    rows = (batch.orderBy(*order) if order else batch).limit(n)
    print(f"-------- batch {batch_id} --------")
    rows.show(n, truncate=False)


def fan_out(batch: DataFrame, batch_id: int, sinks: Iterable[BatchSink]) -> None:
    """Write one batch to several sinks in order, computing it once (persist, write, release)."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink.write(batch, batch_id)
    finally:
        batch.unpersist()

"""Tables: reading a folder of Parquet tables, the relational source table, and the serving tables.

Serving tables may live in external systems (a relational database, a keyed store), which ``append_jdbc`` and
``write_keyed_store`` write to. ``KeyedTable`` is a serving table kept by Spark itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.operators.merge import insert_new, upsert
from pinwheel.schema import conform
from pinwheel.storage import run_folder

# Parts of a serving table by default. A load rewrites whole parts, so a large table wants more of them: enough for a part
# to hold about a gigabyte.
PARTS = 16


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet dataset per table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a relational table over JDBC, split into ``num_partitions`` parallel range reads on a numeric column.

    Filters and column selections on the result are pushed into the database's SQL by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Append rows to a relational table over JDBC, in batched inserts from every partition."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_keyed_store(df: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Write rows to a keyed store whose connector upserts by primary key (for example a Cassandra table)."""
    df.write.format(fmt).mode("append").options(**options).save()


class KeyedTable:
    """A Spark table with a key, partitioned by that key into the column ``part``.

    A write looks up stored keys only in the parts that its rows fall in, and both kinds of writes may be repeated: what
    was written before is found again by its key. ``part`` gives a row's part as text; by default the key's hash is spread
    over ``PARTS`` parts. Keys aren't null.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: T.StructType,
        key: Sequence[str],
        part: Column | None = None,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self.key = list(key)
        self.part = F.pmod(F.xxhash64(*self.key), F.lit(PARTS)).cast("string") if part is None else part

    def ensure(self) -> KeyedTable:
        """Create the table at its location unless the catalog has it; its schema and rows are then left as they are."""
        if not self.spark.catalog.tableExists(self.name):
            location = self.location.replace("\\", "\\\\").replace("'", "\\'")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, part STRING) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (part) LOCATION '{location}'"
            )
            # An empty write makes the folder, if it is new. Rows that another session's catalog knew are still there.
            self.append(self.spark.createDataFrame([], self.schema))
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def _stored(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """All rows, without their part."""
        return self._stored().select(*self.schema.fieldNames())

    def _placed(self, rows: DataFrame) -> DataFrame:
        return conform(rows, self.schema).withColumn("part", self.part)

    def _write(self, placed: DataFrame, mode: str) -> None:
        # Spark inserts by position, and joins move their keys to the front.
        ordered = placed.select(*self.schema.fieldNames(), "part")
        ordered.hint("rebalance", "part").write.mode(mode).insertInto(self.name)

    def alike(self, placed: DataFrame) -> DataFrame | None:
        """The stored rows in the parts that the rows ``placed`` fall in, or None without any such row.

        The names of these parts come to the driver.
        """
        parts = [row["part"] for row in placed.select("part").distinct().collect()]
        return self._stored().filter(F.col("part").isin(parts)) if parts else None

    def upsert(self, rows: DataFrame, stored: DataFrame | None = None) -> None:
        """Write ``rows``, one per key: they replace stored rows of the same key, and all others stay.

        Only the parts that the rows fall in are written again. Spark replaces these when all their rows are ready. ``rows``
        are read more than once, so costly ones are better written first (``written``). ``stored`` saves looking the table up
        again: what ``alike`` found, since the table was last written, for rows that fall in the same parts or more.
        """
        placed = self._placed(rows)
        stored = self.alike(placed) if stored is None else stored
        if stored is not None:
            self._write(upsert(stored, placed, self.key), "overwrite")

    def insert(self, rows: DataFrame) -> None:
        """Append those of ``rows``, one per key, whose key the table doesn't hold. ``rows`` are read twice."""
        placed = self._placed(rows)
        stored = self.alike(placed)
        if stored is not None:
            self._write(insert_new(stored, placed, self.key), "append")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without looking for their keys, as a first load into an empty table may do."""
        self._write(self._placed(rows), "append")


def new_table(
    spark: SparkSession, job: str, schema: T.StructType, key: Sequence[str], part: Column | None = None
) -> KeyedTable:
    """An empty table of its own for one run of ``job``, in a new run folder."""
    location = run_folder(spark, job)
    return KeyedTable(spark, location.rsplit("/", 1)[-1].replace("-", "_"), location, schema, key, part).ensure()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a new run folder, and read from there."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

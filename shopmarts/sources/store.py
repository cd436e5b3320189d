"""Stores: where tables live, and how to read, replace, append and snapshot them.

A store is a format plus options.  Two kinds are supported:

* ``parquet``: a folder; table ``t`` lives at ``{root}/{t}{suffix}``.
* ``jdbc``: a database URL plus reader/writer options (user, password,
  driver class, an optional schema that qualifies table names).

The same transforms run over both; only these functions touch storage.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from typing import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.schemas import PRIMARY_KEYS, as_nullable


@dataclass(frozen=True)
class Store:
    kind: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    suffix: str = ".parquet"
    partitions: int | None = None
    keys: Mapping[str, str] = field(default_factory=dict)

    def describe(self, table: str) -> str:
        if self.kind == "parquet":
            return self.table_path(table)
        return f"{self.location}#{qualified_name(self, table)}"

    def table_path(self, table: str) -> str:
        if self.kind != "parquet":
            raise ValueError("only parquet stores have table paths")
        return f"{self.location.rstrip('/')}/{table}{self.suffix}"


def parquet_store(root: str, suffix: str = ".parquet") -> Store:
    return Store("parquet", root, {}, suffix)


def jdbc_store(
    url: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    schema: str | None = None,
    partitions: int | None = None,
    keys: Mapping[str, str] | None = None,
    **options: str,
) -> Store:
    """A JDBC database, e.g. ``jdbc:postgresql://host:5432/shop``.

    ``schema`` qualifies every table name; PostgreSQL names are quoted so
    that mixed-case table names keep their case.  With ``partitions`` every
    table is read in that many ranges of its key; ``keys`` names the key
    column of tables that are not the shop's own.
    """
    opts = dict(options)
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    if schema is not None:
        opts["__schema"] = schema
    return Store("jdbc", url, opts, "", partitions, keys or {})


def qualified_name(store: Store, table: str) -> str:
    url = store.location.lower()
    if url.startswith("jdbc:postgresql"):
        quoted = '"' + table.replace('"', '""') + '"'
    elif url.startswith("jdbc:mysql") or url.startswith("jdbc:mariadb"):
        quoted = "`" + table.replace("`", "``") + "`"
    else:
        quoted = table
    schema = store.options.get("__schema")
    return f"{schema}.{quoted}" if schema else quoted


def _jdbc_options(store: Store) -> dict[str, str]:
    return {k: v for k, v in store.options.items() if not k.startswith("__")}


@dataclass(frozen=True)
class JdbcPartitioning:
    """Parallel JDBC scan: ``num_partitions`` range slices of a numeric column.

    The bounds only set the stride; rows outside them are still read.
    """

    column: str
    lower: int
    upper: int
    num_partitions: int
    fetch_size: int = 10_000


def partition_key(store: Store, table: str) -> str:
    """The numeric column that splits a table's scan: the one the store names, else the shop's own key."""
    key = store.keys.get(table) or PRIMARY_KEYS.get(table)
    if key is None:
        raise ValueError(f"name a numeric key column of {table} in the store's keys to read it in parallel")
    return key


def jdbc_read_options(store: Store, table: str, partitioning: JdbcPartitioning | None = None) -> dict[str, str]:
    """Options of Spark's JDBC reader for a whole table, in ranges of its key if planned."""
    options = {"url": store.location, "dbtable": qualified_name(store, table), "preferTimestampNTZ": "true", **_jdbc_options(store)}
    if partitioning is not None:
        options |= {
            "partitionColumn": partitioning.column,
            "lowerBound": str(partitioning.lower),
            "upperBound": str(partitioning.upper),
            "numPartitions": str(partitioning.num_partitions),
            "fetchsize": str(partitioning.fetch_size),
        }
    return options


def jdbc_partitioning(
    spark: SparkSession, store: Store, table: str, column: str, num_partitions: int, fetch_size: int = 10_000
) -> JdbcPartitioning | None:
    """A range-partitioned scan plan for a JDBC table on a numeric key.

    The key's bounds come from one ``min``/``max`` query that the database
    answers (from its index on a primary key); the scan is then split into
    ``num_partitions`` strides.  Returns None for an empty table.
    """
    bounds = (
        spark.read.format("jdbc")
        .option("url", store.location)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {qualified_name(store, table)}")
        .options(**_jdbc_options(store))
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return None
    return JdbcPartitioning(column, int(bounds[0]), int(bounds[1]) + 1, num_partitions, fetch_size)


def _canonical(path: str) -> str:
    """One spelling per folder: scheme and host filled in from the cluster's
    settings, and links resolved on the local file system."""
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    qualified = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path)
    if qualified.toUri().getScheme() == "file":
        return "file:" + os.path.realpath(qualified.toUri().getPath())
    return qualified.toString().rstrip("/")


#: Port and schema that a database uses where a URL names none.
DEFAULT_PORTS = {"postgresql": "5432", "mysql": "3306", "mariadb": "3306", "sqlserver": "1433", "oracle": "1521"}
DEFAULT_SCHEMAS = {"postgresql": "public", "sqlserver": "dbo"}
LOCAL_NAMES = ("", "127.0.0.1", "::1", "[::1]")


@dataclass(frozen=True)
class DatabaseTable:
    """Where a table lies, in one spelling however a store writes it."""

    engine: str
    hosts: frozenset[str]
    database: str
    schema: str
    table: str

    def same_as(self, other: DatabaseTable) -> bool:
        """True if both may be one table.  A server can have several addresses, of which one in common is enough."""
        mine, theirs = replace(self, hosts=frozenset()), replace(other, hosts=frozenset())
        return mine == theirs and bool(self.hosts & other.hosts)


def _plain(name: str) -> str:
    """A name without its quotes.  Case is ignored: refusing a copy between
    names that differ only in case is better than emptying a table."""
    return name.strip().strip("\"`[]").lower()


def database_table(store: Store, table: str) -> DatabaseTable:
    """The table that a store's URL, options and schema lead to."""
    address, *settings = re.split(r"[?;&]", store.location.strip())
    options = {k.lower(): v for k, v in (*store.options.items(), *(s.split("=", 1) for s in settings if "=" in s))}
    _, engine, rest = (*address.split(":", 2), "", "")[:3]
    engine = "mysql" if engine.lower() == "mariadb" else engine.lower()
    servers, _, database = rest[2:].partition("/") if rest.startswith("//") else ("", "", rest)
    hosts = set()
    for server in servers.lower().split(","):
        host, port = re.fullmatch(r"(\[.*\]|[^:]*):?(\d*)", server.rpartition("@")[2]).groups() if "(" not in server else (server, "")
        hosts.add(f"{'localhost' if host in LOCAL_NAMES else host}:{port or DEFAULT_PORTS.get(engine, '')}")
    database = _plain(unquote(database.strip("/")) or options.get("databasename") or options.get("database") or "")
    *qualifiers, name = re.findall(r'"[^"]*"|`[^`]*`|\[[^]]*\]|[^."`\[]+', table) or [table]
    schema = _plain(qualifiers[-1] if qualifiers else options.get("__schema") or options.get("currentschema", "").split(",")[0] or DEFAULT_SCHEMAS.get(engine, ""))
    if engine == "mysql":  # a schema is a database there
        database, schema = schema or database, ""
    return DatabaseTable(engine, frozenset(hosts), database, schema, _plain(name))


def same_table(a: Store, b: Store, table: str) -> bool:
    """True when two stores address one and the same physical table."""
    if a.kind != b.kind:
        return False
    if a.kind == "parquet":
        return _canonical(a.table_path(table)) == _canonical(b.table_path(table))
    return database_table(a, table).same_as(database_table(b, table))


def read_table(
    spark: SparkSession,
    store: Store,
    table: str,
    schema: T.StructType | None = None,
    partitioning: JdbcPartitioning | None = None,
) -> DataFrame:
    """Scan a whole table.  With ``schema`` the declared column types are enforced."""
    if schema is not None:
        schema = as_nullable(schema)
    if store.kind == "parquet":
        reader = spark.read
        if schema is not None:
            return reader.schema(schema).parquet(store.table_path(table)).select(*schema.fieldNames())
        return reader.parquet(store.table_path(table))
    if partitioning is None and store.partitions:
        partitioning = jdbc_partitioning(spark, store, table, partition_key(store, table), store.partitions)
    reader = spark.read.format("jdbc").options(**jdbc_read_options(store, table, partitioning))
    df = reader.load()
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def _reject_self_overwrite(df: DataFrame, store: Store, table: str) -> None:
    """Overwriting a table the plan also reads would destroy it; refuse early."""
    if store.kind != "parquet":
        return
    target = _canonical(store.table_path(table))
    for folder in {os.path.dirname(unquote(f)) for f in df.inputFiles()}:
        if f"{_canonical(folder)}/".startswith(f"{target}/"):
            raise ValueError(f"refusing to overwrite {target}: the plan reads from it")


def overwrite_table(df: DataFrame, store: Store, table: str, keep_ddl: bool = False) -> None:
    """Replace a table's rows (and, unless ``keep_ddl``, its definition)."""
    _reject_self_overwrite(df, store, table)
    if store.kind == "parquet":
        df.write.mode("overwrite").parquet(store.table_path(table))
        return
    writer = (
        df.write.format("jdbc")
        .option("url", store.location)
        .option("dbtable", qualified_name(store, table))
        .option("batchsize", "10000")
        .options(**_jdbc_options(store))
    )
    if keep_ddl:
        writer = writer.option("truncate", "true")
    writer.mode("overwrite").save()


def append_table(df: DataFrame, store: Store, table: str) -> None:
    """Bulk-append rows, creating the table when it does not exist yet."""
    if store.kind == "parquet":
        df.write.mode("append").parquet(store.table_path(table))
        return
    (
        df.write.format("jdbc")
        .option("url", store.location)
        .option("dbtable", qualified_name(store, table))
        .option("batchsize", "10000")
        .options(**_jdbc_options(store))
        .mode("append")
        .save()
    )


def _day(as_of: date | datetime | str) -> date:
    if isinstance(as_of, datetime):
        return as_of.date()
    if isinstance(as_of, date):
        return as_of
    return date.fromisoformat(str(as_of)[:10])


def snapshot_name(table: str, as_of: date | datetime | str) -> str:
    """The dated name of a snapshot, e.g. ``dm_order_stats_2025_01_02``."""
    return f"{table}_{_day(as_of).strftime('%Y_%m_%d')}"


def write_snapshot(df: DataFrame, store: Store, table: str, as_of) -> str:
    """Store ``df`` as the snapshot of ``table`` for the run date ``as_of``.

    Parquet keeps every snapshot under ``{table}/snapshot_date=YYYY-MM-DD``;
    the day's folder is replaced directly, so a rerun (even an empty one)
    replaces that day only and leaves other days untouched.  JDBC stores
    write a table named ``{table}_YYYY_MM_DD``.  Returns the snapshot name.
    """
    day = _day(as_of)
    if store.kind == "parquet":
        path = f"{store.table_path(table)}/snapshot_date={day.isoformat()}"
        df.write.mode("overwrite").parquet(path)
    else:
        overwrite_table(df, store, snapshot_name(table, day))
    return snapshot_name(table, day)


def read_snapshot(spark: SparkSession, store: Store, table: str, as_of, schema=None) -> DataFrame:
    day = _day(as_of)
    if store.kind == "parquet":
        path = f"{store.table_path(table)}/snapshot_date={day.isoformat()}"
        reader = spark.read if schema is None else spark.read.schema(as_nullable(schema))
        return reader.parquet(path)
    return read_table(spark, store, snapshot_name(table, day), schema)


def read_snapshots(spark: SparkSession, store: Store, table: str, days=()) -> DataFrame:
    """Snapshots of a table, with a ``snapshot_date`` column.

    A parquet store gives all of them, to prune on that column; a database
    has one table per day, so the ``days`` to read must be named.
    """
    if store.kind == "jdbc":
        if not days:
            raise ValueError("name the days whose snapshots to read from a database")
        parts = [read_snapshot(spark, store, table, d).withColumn("snapshot_date", F.lit(_day(d))) for d in days]
        return reduce(DataFrame.unionByName, parts)
    return spark.read.parquet(store.table_path(table))

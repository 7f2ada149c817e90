"""Namespaces and tables in the session catalog.

Tables are declared over folders (external tables). Publishing writes a new
folder and re-declares the table over it, so a rerun replaces what the table
shows and never appends, and no file is ever deleted: dropping an external
table only removes its catalog entry. Managed tables, whose drop would delete
files, are refused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuenca.sources.files import STAGE_TEXT


def _q(identifier: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in identifier.split("."))


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_entry(spark: SparkSession, table: str) -> None:
    """Remove a table's or view's catalog entry, keeping its files; refuse managed tables."""
    if not spark.catalog.tableExists(table):
        return
    kind = spark.catalog.getTable(table).tableType.upper()
    if kind == "MANAGED":
        raise ValueError(f"{table} is a managed table; dropping it would delete its files")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {_q(table)}")


def reset_namespace(spark: SparkSession, namespace: str, location: str, tables: Sequence[str] = ()) -> None:
    """Create ``namespace`` at ``location`` if missing, then drop ``tables`` so a run starts clean."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)} LOCATION {_lit(location)}")
    for table in tables:
        drop_entry(spark, f"{namespace}.{table}")


def declare_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Point ``table`` at the Parquet folder ``location`` (schema read from the files); return it.

    Folders written by a streaming file sink are read through the sink's commit
    log, so the table shows only committed files.
    """
    drop_entry(spark, table)
    spark.sql(f"CREATE TABLE {_q(table)} USING parquet LOCATION {_lit(location)}")
    return spark.table(table)


def publish(df: DataFrame, table: str, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``location`` and make ``table`` show it; return the table.

    ``location`` must not exist yet. The table is re-declared over it only after
    the write succeeded, so readers see the previous rows or the new ones, never a
    half-written table, and a rerun from any session replaces instead of appending.
    """
    spark = df.sparkSession
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    declare_table(spark, table, location)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_q(table)}")
    return spark.table(table)


def create_text_stage(spark: SparkSession, table: str, columns: Sequence[str], location: str) -> None:
    """Declare an all-text table over headerless ``;`` text at ``location``, bound by position.

    The table is external: dropping it keeps the files.
    """
    cols = ", ".join(f"{_q(c)} STRING" for c in columns)
    opts = ", ".join(f"{_lit(k)} {_lit(v)}" for k, v in {**STAGE_TEXT, "multiLine": "true"}.items())
    drop_entry(spark, table)
    spark.sql(f"CREATE TABLE {_q(table)} ({cols}) USING csv OPTIONS ({opts}) LOCATION {_lit(location)}")


def reload_stage(df: DataFrame, table: str, location: str) -> DataFrame:
    """Empty the stage table and load ``df`` into it, binding columns by position.

    The stage is re-declared over the new, empty folder ``location`` and the
    rows are inserted there, so a reload never appends to an earlier load.
    """
    spark = df.sparkSession
    create_text_stage(spark, table, spark.table(table).columns if spark.catalog.tableExists(table) else df.columns, location)
    df.write.insertInto(table)
    return spark.table(table)


def register_external(spark: SparkSession, table: str, schema: StructType, location: str) -> DataFrame:
    """Expose a Parquet folder as a table with an explicit schema, without moving files.

    Registering again replaces only the catalog entry; dropping the table leaves
    the folder in place.
    """
    cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    drop_entry(spark, table)
    spark.sql(f"CREATE TABLE {_q(table)} ({cols}) USING parquet LOCATION {_lit(location)}")
    return spark.table(table)



def declare_columns(spark: SparkSession, table: str, schema: StructType, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Point ``table`` at the Parquet folder ``location`` with the given columns and types; return it.

    Unlike types inferred from folder names, a partition column keeps its declared type. A
    folder that doesn't exist shows no rows.
    """
    cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(map(_q, partition_by))})" if partition_by else ""
    drop_entry(spark, table)
    spark.sql(f"CREATE TABLE {_q(table)} ({cols}) USING parquet{parts} LOCATION {_lit(location)}")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_q(table)}")
    return spark.table(table)


def declare_view(spark: SparkSession, view: str, table: str, columns: Sequence[str], condition: str) -> DataFrame:
    """Make ``view`` show the ``columns`` of those rows of ``table`` that meet the SQL ``condition``; return it."""
    drop_entry(spark, view)
    spark.sql(f"CREATE VIEW {_q(view)} AS SELECT {', '.join(map(_q, columns))} FROM {_q(table)} WHERE {condition}")
    return spark.table(view)


def move_partition(spark: SparkSession, table: str, partition: Mapping[str, str], location: str) -> None:
    """Make one partition of ``table`` show the files in ``location``; its earlier files stay where they are."""
    spec = ", ".join(f"{_q(name)} = {_lit(value)}" for name, value in partition.items())
    spark.sql(f"ALTER TABLE {_q(table)} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {_lit(location)}")
    spark.sql(f"ALTER TABLE {_q(table)} PARTITION ({spec}) SET LOCATION {_lit(location)}")
    spark.catalog.refreshTable(table)

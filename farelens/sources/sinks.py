"""Writers: catalog tables, new result folders and idempotent partitioned sets.

No writer here deletes a folder wholesale. New results go to a folder that
must not exist yet; idempotent loads use Spark's dynamic partition overwrite,
which replaces only the partitions present in the data being written.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 100) -> Iterator[None]:
    """Let tasks keep a file open for each partition value they meet.

    Otherwise every task first sorts all its rows by partition, which takes memory
    for each of them. Only a task that meets over ``open_files`` values still
    sorts the rest of its rows.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, open_files)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def save_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Persist ``df`` as catalog table ``name`` and return the saved table.

    Fails when a table of that name already exists; it never overwrites or
    appends. With ``path`` the table is external and its files live there,
    which on a cluster should be shared storage.
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_new(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write ``df`` to a folder that must not exist yet."""
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.save(path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df``.

    Rerunning a load, or running it again after a stopped attempt, leaves each
    partition exactly once: the job commit swaps in whole partitions, and
    partitions absent from ``df`` are left alone. No shuffle is added, so a
    month holding most rows is still written by every task in parallel;
    ``max_records_per_file`` bounds the file size.
    """
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_by)
    )
    with unsorted_writes(df.sparkSession):
        writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet folder with a declared schema.

    The schema fixes the partition columns' types instead of inferring them
    from folder names.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)

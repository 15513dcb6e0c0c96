"""Table sinks: Parquet datasets that are complete or absent, and published views.

A table is a Parquet directory; it counts as existing only once Spark's job commit has
written its `_SUCCESS` marker, so a write stopped part way leaves nothing a reader trusts
and the next run replaces it. A complete table is never replaced unless the caller asks.
Replacing and partition merges rely on Spark's own overwrite commit; this module never
deletes files itself.

Paths go through Hadoop's FileSystem API, so the same code works on local disk, HDFS or
an object store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


class TableExistsError(RuntimeError):
    """Raised when a complete table exists and replacement was not requested."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a committed dataset."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a job state marker)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_table(
    df: DataFrame,
    path: str,
    *,
    replace: bool = False,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write `df` as a Parquet table at `path`.

    Refuses a complete existing table unless `replace`; an incomplete leftover of a stopped
    run is replaced, so a rerun never leaves a partial or doubled table.
    """
    spark = df.sparkSession
    if table_exists(spark, path) and not replace:
        raise TableExistsError(f"table at {path} exists; pass replace=True to replace it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Rewrite only the partitions present in `df`; the others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(path)


def write_tables_together(
    outputs: Mapping[str, DataFrame], paths: Mapping[str, str], *, replace: bool = False, workers: int = 4
) -> None:
    """Write independent tables as concurrent Spark jobs of one session, so small outputs
    share the cluster instead of waiting for each other. Any failure is raised after the
    other writes finish; each table is complete or replaced on rerun, as in `write_table`."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(outputs)))) as pool:
        futures = [pool.submit(write_table, df, paths[name], replace=replace) for name, df in outputs.items()]
    for f in futures:
        f.result()


def register_views(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Publish stored tables as temporary views of the same names."""
    views = {}
    for name, path in paths.items():
        df = read_table(spark, path)
        df.createOrReplaceTempView(name)
        views[name] = df
    return views

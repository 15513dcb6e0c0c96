"""Tables that a stream writes batch by batch, and folds together as it runs.

Each micro-batch has a folder of its own, so one that is written again after a failure
replaces itself. Every so often all rows so far are merged into a new compact copy. Readers
take the newest complete copy and the batches after it: a copy being written changes nothing
for them, and they never read more than a bounded number of batches. Folders that a copy
has replaced are no longer read; they can be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslift.sources.sinks import overwrite_partitions, path_exists, subfolders, table_exists

COMPACT_EVERY = 100
Merge = Callable[[DataFrame], DataFrame]


def _copies(path: str) -> str:
    return f"{path.rstrip('/')}_compact"


def _newest_copy(spark: SparkSession, path: str) -> int | None:
    """The last batch in the newest complete copy."""
    folder = _copies(path)
    upto = [int(name.removeprefix("upto=")) for name in subfolders(spark, folder) if name.startswith("upto=")]
    return max((n for n in upto if table_exists(spark, f"{folder}/upto={n}")), default=None)


def write_batch(batch: DataFrame, path: str, batch_id: int, merge: Merge) -> None:
    """Store the rows of one batch; after every COMPACT_EVERY batches, `merge` folds all rows together.

    `merge` takes rows with their batch_id and must keep that column.
    """
    overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])
    if (batch_id + 1) % COMPACT_EVERY == 0:
        merge(read_batches(batch.sparkSession, path)).write.mode("overwrite").parquet(f"{_copies(path)}/upto={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows stored so far with their batch_id, or None before the first batch."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    newest = _newest_copy(spark, path)
    if newest is None:
        return rows
    return spark.read.parquet(f"{_copies(path)}/upto={newest}").unionByName(rows.filter(F.col("batch_id") > newest))

"""Distributed file listing that runs on executors and returns a DataFrame.

Unlike Spark's file sources, the listing includes zero-byte files.
"""

import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.storage import checkpoint
from airledger.task_storage import resolve_filesystem

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = (
    "path string, name string, landed_at timestamp, size_bytes long, address string"
)

_BYTES_PER_TASK = 32 << 20
_ENTRIES_PER_BATCH = 10_000
# A null size_bytes marks a directory that has not been listed yet.
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ns": pa.int64(), "size_bytes": pa.int64()}
)


def list_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Recursively list non-hidden files matching the glob `names` under the qualified `folder`.

    One task lists the top level, then its subdirectories are distributed across all cores.
    """
    entries = spark.range(0, 1, 1, 1).selectExpr(
        "'' AS path", "bigint(NULL) AS size_bytes"
    )
    expand_folders = partial(_expand_folders, folder=folder, names=names)
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    return _to_file_listing(
        entries.mapInArrow(partial(expand_folders, recursive=False), schema)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(expand_folders, recursive=True), schema),
        folder,
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Checkpoint a file listing and repartition it based on file count and total size."""
    metrics = Observation()
    checkpointed_df = checkpoint(
        files.observe(metrics, F.expr("count(*) n"), F.expr("sum(size_bytes) bytes"))
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        metrics.get["n"],
        max(parallelism, (metrics.get["bytes"] or 0) // _BYTES_PER_TASK),
    )
    return checkpointed_df.repartition(max(num_partitions, 1))


def list_skipped_empty_files(scan_df: DataFrame, folder: str) -> DataFrame:
    """List the empty files skipped by a `binaryFile` scan of `folder`.

    Used for storage that tasks cannot access directly. The scan's existing file index is converted
    to a DataFrame without leaving the JVM.
    """
    spark = scan_df.sparkSession
    jvm = spark._jvm
    input_files = spark._jsparkSession.createDataset(
        jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq(),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    # inputFiles() returns URLs with literal plus signs and an explicit empty host (":///").
    path_expr = "replace(url_decode(replace(value, '+', '%2B')), ':///', ':/') AS path"
    skipped_df = (
        DataFrame(input_files.toDF(), spark)
        .selectExpr(path_expr)
        .join(scan_df, "path", "left_anti")
    )
    return _to_file_listing(
        skipped_df.selectExpr(
            f"substr(path, {len(folder) + 2}) AS path",
            "NULL AS modified_ns",
            "0L AS size_bytes",
        ),
        folder,
    )


def _to_file_listing(entries: DataFrame, folder: str) -> DataFrame:
    return entries.select(
        "path",
        F.substring_index("path", "/", -1).alias("name"),
        F.expr("timestamp_millis(bigint(modified_ns) div 1000000) AS landed_at"),
        "size_bytes",
        F.concat(F.lit(f"{folder}/"), "path").alias("address"),
    )


def _expand_folders(
    entries: Iterator[pa.RecordBatch], folder: str, names: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory in `entries` with its contents."""
    filesystem, root = resolve_filesystem(folder)

    def expand_entry(entry: dict) -> Iterator[dict]:
        if entry["size_bytes"] is not None:
            yield entry
            return
        selector = FileSelector(f"{root}/{entry['path']}".rstrip("/"), True, recursive)
        for info in filesystem.get_file_info(selector):
            path = info.path[len(root) + 1 :]
            should_include = (
                fnmatchcase(info.base_name, names) if info.is_file else not recursive
            )
            if should_include and not any(
                segment.startswith((".", "_")) for segment in path.split("/")
            ):
                yield {
                    "path": path,
                    "modified_ns": info.mtime_ns,
                    "size_bytes": info.size,
                }

    expanded_entries = (
        file
        for batch in entries
        for entry in batch.to_pylist()
        for file in expand_entry(entry)
    )
    for rows in batched(expanded_entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), _ENTRY_SCHEMA)

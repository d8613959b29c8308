"""Materialize intermediate results to shared storage so that they survive executor loss."""

import posixpath
import re
import tempfile
import uuid
from urllib.parse import urlsplit
from weakref import WeakSet

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PAGE_ROWS = 2_000

_materialized: WeakSet[DataFrame] = WeakSet()
_columnar: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadloom-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaClass]:
    """Return the Hadoop ``FileSystem`` for ``path`` and the Hadoop ``Path`` class."""
    sc = spark.sparkContext
    path_class = sc._jvm.org.apache.hadoop.fs.Path
    return path_class(path).getFileSystem(sc._jsc.hadoopConfiguration()), path_class


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and truncate its lineage, unless already materialized."""
    if df not in _materialized:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_sorted(df: DataFrame, column: str) -> DataFrame:
    """Materialize ``df`` as Parquet files sorted by ``column``, for repeated narrow range scans.

    A checkpoint is always read in full, whereas predicate pushdown skips most of the Parquet pages.
    """
    path = new_checkpoint_path(df.sparkSession, "ordered")
    writer = df.sortWithinPartitions(column).write
    writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize a large table as Parquet so that each consumer benefits from column pruning.

    Unlike a checkpoint, these files do not preserve partitioning and are not cleaned up.
    """
    path = new_checkpoint_path(df.sparkSession, "columns")
    # Measurements rarely repeat, so dictionary encoding only slows the write.
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    options = {f"parquet.enable.dictionary#{name}": "false" for name in float_columns}
    df.write.options(**options).parquet(path)
    parquet_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _columnar.add(parquet_df)
    return parquet_df


def is_columnar(df: DataFrame) -> bool:
    """Return whether ``df`` came from :func:`materialize_columnar`, making a copy unnecessary."""
    return df in _columnar

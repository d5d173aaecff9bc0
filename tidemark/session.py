"""Session settings every job relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All hour buckets, years and ISO texts are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path.  It is read from the
    session; callers that run locally (tests) set it before calling.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, local runs) may use a folder of
        # its own; it is recorded in the session so every job reuses it.
        import tempfile

        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(base_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a table folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_source_path(base_dir: str, name: str) -> str:
    """A pattern the streaming file source can watch for a named table.

    The table may be a single landed file or a folder of files; the pattern
    names it exactly, and new files landed under the folder are picked up.
    """
    path = os.path.join(base_dir, f"{name}[.]parquet")
    if os.path.isdir(os.path.join(base_dir, f"{name}.parquet")):
        path = os.path.join(base_dir, f"{name}.parquet")
    return path


def ship_by_value(module_name: str) -> None:
    """Send the Python functions of a module to workers by value.

    Functions handed to ``mapInPandas`` or ``applyInPandasWithState`` then run
    on executors that do not have this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def spread(df, spark: SparkSession | None = None):
    """Spread an under-split input across the cluster's cores.

    A table landed as a few large files reads as a few tasks, which leaves
    most cores idle during the CPU-heavy parse.  When the input has fewer
    partitions than the default parallelism it is redistributed round-robin
    to that many; an input with enough splits (the normal case at scale) is
    returned as it is, without a shuffle.
    """
    spark = spark or df.sparkSession
    try:
        want = spark.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (remote clients) keep the input as is.
        return df
    if have < want:
        return df.repartition(want)
    return df


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a job and
    must be the same in all of them (positions numbered inside range
    partitions) or is costly to compute twice.  The lineage is cut there,
    so a lost executor does not recompute the work above it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)

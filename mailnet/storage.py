"""Where jobs keep the tables they write.

Jobs write their outputs and intermediate stage tables under a folder the
caller names. When the caller names none, a fresh folder is taken under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach and which survives the loss of any one executor. A
machine-local temporary folder is only ever used on a local master.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed.

    The folder comes from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only on a local master, where every task shares one
    file system, is a temporary folder chosen when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the whole cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailnet-checkpoints-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else fresh_dir(spark, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    Reading back cuts the lineage: later stages start from stored files, so a
    lost executor never forces the upstream plan to be recomputed.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_table` with its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def join_path(base: str, *parts: str) -> str:
    """``base`` and ``parts`` joined with slashes; ``base`` may be a URI."""
    return "/".join([base.rstrip("/"), *parts])


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself, such as a superseded round.

    Only for paths made by :func:`fresh_dir` in the same run; never for a
    path that came from a caller, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)

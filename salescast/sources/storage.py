"""Table sinks and the shared working folder.

Intermediate results that cut lineage go to the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On a
    cluster one of them must be set, as executors share no other folder.  A
    local session, where all tasks see the same disk, may use its warehouse.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_salescast_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, purpose: str, *inputs: str) -> str:
    """The folder in which a job on these inputs keeps its state, the same for
    every run, so that a later run continues from there."""
    key = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:16]
    return posixpath.join(checkpoint_root(spark), f"{purpose}-{key}")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return posixpath.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Create a Parquet table at ``path``; an existing path is an error, so a
    job never removes data it did not write in the same run."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts lineage so later stages reuse the result instead of recomputing it,
    and survives executor loss (unlike cached or locally checkpointed data).
    """
    path = scratch_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent content checksum of ``df``."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_version(spark: SparkSession, path: str) -> str:
    """Changes when the file at ``path`` is written anew; empty for a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return "" if status.isDirectory() else f"{status.getModificationTime()} {status.getLen()}"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one new small text file atomically where the file system allows:
    write a sibling temporary file, then rename it into place.  An existing
    file at ``path`` is an error."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    fs = final.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        raise OSError(f"could not commit {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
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

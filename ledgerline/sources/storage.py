"""Where jobs write their tables, and how.

Jobs take their target folder as an argument. When a caller gives none, the
session's ``spark.sql.warehouse.dir`` is used, or ``spark.checkpoint.dir`` on a
cluster without a warehouse folder, under a ``ledgerline`` folder. Every write
replaces the previous copy.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def default_target(spark: SparkSession, name: str) -> str:
    """``<warehouse dir>/ledgerline/<name>``.

    While the warehouse is still Spark's default, it is a folder on the driver's
    own disk that the executors of a cluster cannot share. There
    ``spark.checkpoint.dir`` takes its place; without that setting either, this
    raises ``ValueError``.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = root.removeprefix("file:").replace("//", "/") == os.path.join(os.getcwd(), "spark-warehouse")
    if unset and not re.match(r"local($|\[)", spark.sparkContext.master):
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("set spark.sql.warehouse.dir to a folder that the driver and all executors share")
        root = root.rstrip("/")
    return f"{root}/ledgerline/{name}"


def source_name(path: str) -> str:
    """A folder name that stands for one source folder and no other."""
    readable = re.sub(r"[^A-Za-z0-9._-]+", "_", path.strip("/"))[-80:]
    return f"{readable}-{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:12]}"


def extract_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a file or folder, from the names,
    sizes and modification times of its files. Replacing the extract changes it."""
    files = spark.read.format("binaryFile").load(path)
    seen = F.xxhash64("path", "length", "modificationTime")
    return f"{files.agg(F.coalesce(F.bit_xor(seen), F.lit(0))).first()[0] & 0xFFFFFFFFFFFFFFFF:016x}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace ``path`` with ``df`` as Parquet (optionally in ``partition_by``
    folders) and return the rows written.

    The count comes from the written files' footers, not from a second pass
    over the data.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``DataFrame.checkpoint`` writes to.

    Uses the context's folder or the ``spark.checkpoint.dir`` setting of the
    session; only when neither is set does it fall back to a folder under the
    session's warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or default_target(spark, "_checkpoints")
    sc.setCheckpointDir(folder)
    return folder

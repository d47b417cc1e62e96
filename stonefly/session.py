"""Session-level helpers: shared work folders and checkpointing.

Jobs that write intermediate or final files put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster). Only a local session may leave it unset; it then gets a fresh
temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_WORK_SUBDIR = "stonefly-work"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh temporary folder.

    On a cluster the executors don't share the driver's disk, so there an unset folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="stonefly-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return it read back.

    Used inside iterative jobs so that each round's plan does not grow with the
    number of rounds, and so lost executors re-read the written round instead
    of recomputing every earlier one. Unlike an unpersisted RDD checkpoint, the
    data is computed only once, and the planner sees its real size.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"lineage-{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage_observed(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, dict]:
    """``cut_lineage`` that also returns aggregate ``metrics`` of the written rows.

    The metrics are computed by the write job itself (``DataFrame.observe``),
    so a loop can test, say, whether a round produced any rows without running
    a second job over what it just wrote.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"lineage-{name}")
    obs = Observation(f"{name}-{uuid.uuid4().hex[:12]}")
    df.observe(obs, *[c.alias(k) for k, c in metrics.items()]).write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), obs.get


def broadcast_bytes(spark: SparkSession) -> int:
    """Up to this size Spark sends a table to every task to join it; negative if never."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_database(spark: SparkSession, job: str) -> str:
    """Create a database for one run of ``job``, located in a fresh work folder.

    Managed tables written by the run live inside it, so repeated runs never
    meet a leftover table folder.
    """
    name = f"stonefly_{job}_{uuid.uuid4().hex[:10]}"
    location = work_dir(spark, f"db-{job}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name

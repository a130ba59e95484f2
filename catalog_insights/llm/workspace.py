"""Lineage cuts and scratch folders in the folder that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from catalog_insights.operators.staging import map_batches
from catalog_insights.session import checkpoint_root

__all__ = ["cut_lineage", "fresh_folder", "map_batches", "shared_root"]


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Only a local session without one gets a temporary folder; on a cluster a
    machine's own folder would be out of the executors' reach, so that is an error.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="catalog-insights-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run's files, below the shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"

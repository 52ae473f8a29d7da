"""Where jobs put the tables and snapshots they write.

Jobs that materialise results (staged snapshots, ledgers, report folders,
stream checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Every run takes a fresh sub-folder, so concurrent
runs never collide and nothing has to be cleared first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored results: the same for every session with the same settings.

    This is ``spark.checkpoint.dir``, or where that is unset the warehouse
    folder, so that a later session finds what an earlier one has left.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of ``label``."""
    return f"{shared_root(spark)}/mealmetrics/{label}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, label: str) -> str:
    """A fixed folder under the shared root, for state that must survive restarts.

    The library version is part of the path, so outputs written by another
    version are never resumed.
    """
    from mealmetrics import __version__

    return f"{shared_root(spark)}/mealmetrics/v{__version__}/{label}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    Iterative work (model fitting, several passes over the same features)
    then reads the stored rows instead of recomputing the whole plan, and a
    lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)

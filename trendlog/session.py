"""Where jobs keep their durable working files.

Streaming checkpoints, staged outputs and lineage cuts go under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a local session that
has none set (a laptop or a test run), a private folder is made once and
registered as the checkpoint directory, so later calls agree on it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; name a folder on shared storage that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendlog-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where a result is read twice and both reads must see the same rows
    (for example a range partitioning whose boundaries come from sampling).
    A reliable checkpoint survives the loss of the executors that wrote it.
    """
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)

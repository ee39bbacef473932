"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write intermediate or published tables need a folder every
executor can reach. The cluster names one in `spark.checkpoint.dir`; it is
read from the session, and only when it is unset on a local-mode session
(tests, a laptop) is a private temporary folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, set up if needed."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="rentscope-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for job `name` under the shared checkpoint folder.

    With `fresh`, a new unique sub-folder is returned so a run never sees
    files of an earlier run.
    """
    base = f"{checkpoint_root(spark)}/rentscope/{name}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Where jobs keep durable intermediate data: checkpoints, stream state and output tables.

On a cluster this must be a shared folder that survives the loss of any executor, so it
is taken from the session (``spark.checkpoint.dir`` or the context's checkpoint dir).
Only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only for local runs."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # The context appends a per-application folder; keep job folders beside it.
        return root.rstrip("/").rsplit("/", 1)[0] if _is_app_subdir(root) else root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so checkpoints and stream state survive executor loss"
        )
    local_dir = tempfile.mkdtemp(prefix="cinelens-ckpt-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def _is_app_subdir(path: str) -> bool:
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
    except ValueError:
        return False
    return True


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the checkpoint root.

    Passing the same ``run_id`` again resumes that run (stream checkpoints, committed
    files); ``None`` starts a new run.
    """
    run = run_id or uuid.uuid4().hex
    return os.path.join(checkpoint_root(spark), "cinelens", job, run)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


class Staging:
    """Intermediate tables of one run of one job, written as Parquet to the shared checkpoint folder.

    Writing a table and reading it back cuts its lineage, so a lost executor costs a reread, and
    gives Spark its real size when it chooses joins.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = job_folder(spark, job)
        self.paths: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return the stored table."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_last(self, n: int) -> None:
        """Delete all but the last ``n`` tables that this object wrote."""
        old, self.paths = self.paths[:-n], self.paths[-n:]
        for path in old:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

"""Session settings and the shared work folder.

Jobs that write tables (count files, snapshots, streams and their checkpoints)
put them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
never on a machine-local path. Each run takes a fresh subfolder so reruns
never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs: adaptive execution (runtime broadcast choice,
# partition coalescing, skewed-join splitting) and UTC timestamps. The streams
# keep no Spark state (they only append), so no state
# store settings are needed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "corpuslens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set.

    Read from the session setting ``spark.checkpoint.dir``, or from the
    checkpoint folder set on the Spark context at run time.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local Spark context expose only the setting
            path = None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpuslens/{name}-{uuid.uuid4().hex[:12]}"

"""A Spark session configured the way the sync jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution splits skewed join keys and
# turns a join side into a broadcast only once its shuffled size is measured.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "tidemark", *, master: str | None = None,
                  checkpoint_dir: str | None = None, measured_broadcasts_only: bool = False,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the cluster does not already name
    one in ``spark.checkpoint.dir``; it must be a folder every executor can
    reach. With ``measured_broadcasts_only`` Spark broadcasts a join side only
    after adaptive execution has measured it, never on a static size estimate.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if measured_broadcasts_only:
        conf["spark.sql.autoBroadcastJoinThreshold"] = "-1"
        conf.setdefault("spark.sql.adaptive.autoBroadcastJoinThreshold", "64MB")
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        if checkpoint_dir is None:
            raise ValueError("name a shared checkpoint folder: spark.checkpoint.dir is not set")
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        sc.setCheckpointDir(checkpoint_dir)
    return spark

"""Session helpers: a configured local session for tests and scripts, and the
shared checkpoint folder that iterative and streaming jobs write to.

On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
system path) and must be set. Only a local-mode session without the setting
gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "amity") -> SparkSession:
    """A session with the settings the library relies on (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Also points ``SparkContext`` checkpoints there, so ``DataFrame.checkpoint()``
    cuts lineage into the same shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared file system to name; its own
        # scratch folder is as shared as it gets.
        root = tempfile.mkdtemp(prefix="amity-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and staged tables")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and read it back.

    Besides cutting lineage, this lets adaptive execution split a hot key when
    the table is joined: a grouped frame arrives dealt by its key already, and
    only joins that shuffle both sides can be split.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """:func:`written`, dealt by ``key``: later joins and groupings by ``key`` need not shuffle the table.

    For tables that many rounds join with something small.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, key).write.bucketBy(tasks, key).option("path", path).option("compression", "zstd")
     .saveAsTable(table))
    saved = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay, and ``saved`` knows them
    return saved

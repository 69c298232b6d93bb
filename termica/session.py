"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write (sinks, checkpoints, landed tables) put their files under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared by
all executors. Each run takes a fresh sub-folder, so runs never collide and
nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app: str = "termica", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured as the tests and tools expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session or its context."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if conf:
        return conf.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share "
        "(SparkContext.setCheckpointDir or --conf)"
    )


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or ``default`` only when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        conf = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
        sc.setCheckpointDir(conf or default)
    return shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/termica/{job}/{uuid.uuid4().hex}"


def app_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder that ``job`` keeps for this application's name and ``inputs`` from run to run."""
    of = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/termica/{job}/{quote(spark.sparkContext.appName, safe='')}/{of}"

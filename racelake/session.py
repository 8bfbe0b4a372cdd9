"""Session helpers: a local session for development, and the shared work folder.

On a cluster the session comes from the platform; jobs only read two
settings from it: ``spark.checkpoint.dir`` (a shared folder every executor
can reach, used to cut lineage and to hold intermediate tables) and the
session time zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "racelake",
                  shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A local session with adaptive execution, UTC and no web UI."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When a local session names none, a fresh folder is made and set, so
    ``DataFrame.checkpoint`` and the work tables have a home.  On a cluster a
    folder of one machine would not do, so the setting is needed there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not conf:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a folder that all executors share")
        conf = tempfile.mkdtemp(prefix="racelake-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's tables, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs that don't need each other side by side; their results, in the order given.

    A small table keeps few cores busy, and the others can work on the next one
    meanwhile.  A failure is raised when all jobs have ended.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI, for local inspection in tests."""
    if uri.startswith("file:"):
        uri = uri[len("file:"):]
        while uri.startswith("//"):
            uri = uri[1:]
    return os.path.normpath(uri)

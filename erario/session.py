"""Session helpers: a configured local session and the shared work folder.

Jobs that write intermediate or published tables put them under the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage
on a cluster.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "erario", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured for the library (adaptive execution on, UI off)."""
    session = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    work_root(session)
    return session


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    When it is unset, a local session gets a new temporary folder (also set as
    the checkpoint folder); any other session must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="erario-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_tag() -> str:
    """A sortable, unique name for one run's output."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def published_folder(spark: SparkSession, name: str) -> str:
    """The lasting folder under the work root of the published tables ``name``."""
    return f"{work_root(spark)}/erario/published/{name}"


def name_key(name: str) -> str:
    """A short folder name that stands for any text."""
    return hashlib.sha256(name.encode()).hexdigest()[:16]


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of ``name``."""
    return f"{work_root(spark)}/erario/{name}/{run_tag()}"

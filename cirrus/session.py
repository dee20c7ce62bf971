"""Session helpers: UTC time zone and a shared scratch folder for written intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Forecast days and hours are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOT: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so jobs
    write their intermediates and tables there. Only when it is unset (a local
    session) is a fresh folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    global _LOCAL_ROOT
    try:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get().rstrip("/")
    except Exception:
        pass
    if _LOCAL_ROOT is None:
        master = spark.conf.get("spark.master", "local")
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="cirrus-checkpoints-")
        try:
            spark.sparkContext.setCheckpointDir(_LOCAL_ROOT)
        except Exception:
            pass
    return _LOCAL_ROOT


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cirrus/{job}-{uuid.uuid4().hex[:12]}"

"""Where jobs keep what they write.

Jobs that persist results (feature tables, quarantines, partitioned copies,
stream checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``, the same folder ``DataFrame.checkpoint`` uses. On a
cluster that setting must point at shared storage; only a local session
without the setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "farelens"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect)
    session, whose server applies its own checkpoint setting."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a temporary folder is created and registered as the
    checkpoint directory; on a cluster an unset setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and written tables survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="farelens-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory."""
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/" + _PACKAGE_FOLDER + "/checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{_PACKAGE_FOLDER}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """The folder ``job`` uses for input ``key`` on every run.

    Idempotent jobs write here so that a rerun replaces its own earlier output
    instead of adding a second copy.
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/{_PACKAGE_FOLDER}/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint directory.

    Used before a result is read several times (model fitting, encoders) so
    that a lost executor recomputes from the checkpoint, not from the raw scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Where jobs put what they write: deltas, next states, run summaries, stream state.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), so that
written tables and streaming checkpoints survive the loss of any executor.
On a cluster the setting is required.  Only a local-mode session with no
setting gets a scratch folder of its own (as tests and local trials need).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """No shared folder is configured for the job's output."""


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise WorkspaceNotConfigured("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapdiff-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace_root(spark), "snapdiff", *parts])


def new_run_id(prefix: str = "run") -> str:
    """A fresh, sortable id for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def source_tag(path: str) -> str:
    """A short stable name for a source folder, to keep per-source tables apart."""
    return hashlib.sha256(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


# Layout version of folders that persist across runs (stream checkpoints and
# outputs, versioned tables); bumped whenever their schema changes.
LAYOUT_VERSION = "v2"

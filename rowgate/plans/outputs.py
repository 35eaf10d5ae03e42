"""Where named queries that write files put their outputs.

Outputs go to a shared folder the cluster names: the session setting
`spark.rowgate.outputDir` if present, otherwise a folder under
`spark.checkpoint.dir`. Intermediate tables take a fresh sub-folder; a job over
the same tables always has the same one, and puts each of its runs in there.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "spark.rowgate.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts, from the session."""
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.gettempdir()  # one machine: its own folder is shared by all tasks
    if not root:
        raise ValueError(
            f"Set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return root


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return os.path.join(shared_root(spark), "rowgate-runs", f"{job}-{uuid.uuid4().hex}")


def job_output_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The folder that holds all runs of a job over the tables in `folder`."""
    tables = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return os.path.join(shared_root(spark), "rowgate-jobs", f"{job}-{tables}")

"""Where jobs keep the tables they write.

Jobs that store tables (the fact, its merge staging copies, stream
progress) need a folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or by ``setCheckpointDir``.

    Without one, ``RuntimeError`` is raised: a folder local to one machine would
    not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/nightledger/{label}-{uuid.uuid4().hex[:12]}"

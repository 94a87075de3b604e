"""Shared storage for job outputs and streaming progress.

Jobs that write (exports, tables, stream checkpoints) place their output
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files.  A local session
without that setting gets a fresh private folder; a cluster session must
set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="accesslens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder path for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/accesslens/{job}/{uuid.uuid4().hex}"


def stable_location(spark: SparkSession, job: str, name: str) -> str:
    """A folder path for ``job`` that is the same for every run with ``name``."""
    return f"{shared_root(spark)}/accesslens/{job}/{name}"


def files_key(spark: SparkSession, path: str) -> str:
    """A key of the files at ``path``: it changes with their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    one = F.xxhash64("path", "length", "modificationTime")
    return f"{(files.agg(F.bit_xor(one)).first()[0] or 0) % (1 << 64):016x}"

"""Session helpers: shipping this package to Python workers and choosing checkpoint folders."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tillcast`` importable in Python workers that run pandas functions.

    The package is zipped once per driver process and distributed with
    ``addPyFile``, the standard way to ship a pure-Python library with a job.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tillcast-")
    target = os.path.join(folder, "tillcast.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("tillcast", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's files under the session's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage.  Only a local
    session without that setting gets a new local folder, which is then also
    registered as its checkpoint folder.
    """
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="tillcast-work-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"

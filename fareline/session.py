"""Where a job keeps the tables and checkpoints it writes.

Everything a job persists lives below the shared folder that the cluster names in
``spark.checkpoint.dir``: that folder is visible to every executor and survives the
loss of any of them.  The library reads the setting from the session and never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder shared by all executors "
            "(for example on distributed storage) before running a fareline job"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run's tables and models."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{shared_root(spark)}/fareline/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str, folder: str | None = None) -> str:
    """Create a fresh catalog database stored below the shared root, and return its name."""
    folder = folder or new_run_folder(spark, label)
    name = "fareline_" + folder.rsplit("/", 1)[-1].replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}'")
    return name


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Arrow-batched UDFs of this library run library code on the executors.  The
    package is zipped once per Spark context into the shared folder and added with
    ``addPyFile``; a cluster that installs the package on every node needs nothing.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(__file__))
    token = (id(sc), package_dir)
    if token in _SHIPPED:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{new_run_folder(spark, 'package')}.zip"
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(target)
    fs = jvm_path.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = fs.create(jvm_path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(token)

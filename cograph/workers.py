"""Making the package importable by Python workers.

Pandas UDFs defined in this package reference its modules, so executors must
be able to import ``cograph``. The package is zipped once per application
and added with ``SparkContext.addPyFile``, which ships it to every executor
(and to executors that join later).
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add the ``cograph`` package to the Python path of every executor, once."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="cograph-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "cograph"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)

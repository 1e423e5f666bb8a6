"""Shipping the package to Python workers of an existing session."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package on the Spark driver and add it to every executor's
    Python path (once per SparkContext), so functions that run in Python
    workers (pandas UDFs, stateful stream functions, sinks) can import it."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tillflow-pkg-"), "tillflow.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("tillflow", os.path.relpath(full, root)))
    sc.addPyFile(out)
    _SHIPPED.add(id(sc))

"""Intermediate tables in the shared folder of the cluster, and code for its executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logcounts.session import fresh_dir

_shipped: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table under ``spark.checkpoint.dir`` and read back.

    What follows neither repeats the work nor depends on executors that did it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that their
    Python finds it wherever the driver imported it from."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parents[2]
    archive = Path(tempfile.mkdtemp(prefix="logcounts-")) / "logcounts-package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted((root / "logcounts").rglob("*.py")):
            out.write(file, file.relative_to(root))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)

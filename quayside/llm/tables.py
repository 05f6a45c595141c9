"""What the text operators share: their input columns, intermediate tables, and the package on executors."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import stored

__all__ = ["one_in_four", "ship_package", "stored", "texts_of"]


def texts_of(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names, so that other columns can't clash."""
    return documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def one_in_four(id_col: str = "doc_id"):
    """The rows held out from learning: crc32 of the id as text, modulo 4, is 2."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


@functools.cache
def _package_archive() -> str:
    """This package as a zip file, made once per process."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    return shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="quayside-"), "quayside"), "zip", root, "quayside")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that it needn't be installed there."""
    context = spark.sparkContext
    if not getattr(context, "_quayside_sent", False):
        context.addPyFile(_package_archive())
        context._quayside_sent = True

"""Small files and folder names on any file system that Spark can reach."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers see them."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern such as ``<folder>/*``, in order; none if the folder doesn't exist."""
    target, files = _open(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(target) or ())


def read_text(spark: SparkSession, path: str) -> str:
    target, files = _open(spark, path)
    stream = files.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, folder: str, name: str, text: str, draft: str) -> bool:
    """Write a file that must not exist yet; False if another writer was first.

    The text goes to a file named ``draft`` and is then moved, so no reader sees half of it.
    """
    jvm = spark._jvm
    source, files = _open(spark, f"{folder}/{draft}")
    stream = files.create(source, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(source), files.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")), never_replace)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.toString():
            raise
        files.delete(source, False)
        return False
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    target, files = _open(spark, path)
    files.delete(target, True)

"""Small records that publish finished work, on any file system Spark can reach.

A record appears under its name whole or not at all: it is written under a hidden
name, which readers skip, and then renamed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _file(spark: SparkSession, path: str):
    # Asking for the class by its full name takes one call instead of one per package.
    target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def write_record(spark: SparkSession, folder: str, name: str, record: dict) -> None:
    """Publish ``record`` as ``folder``/``name``; an existing record of that name is an error."""
    files, target = _file(spark, f"{folder}/{name}.json")
    _, hidden = _file(spark, f"{folder}/.{name}.json")
    out = files.create(hidden, True)
    out.write((json.dumps(record) + "\n").encode())
    out.close()
    if files.exists(target) or not files.rename(hidden, target):
        raise FileExistsError(f"{folder}/{name}.json")


def read_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All records of a folder; no rows where none was published yet."""
    return spark.read.schema(schema).json(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _file(spark, path)
    return files.exists(target)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    files, target = _file(spark, path)
    files.delete(target, True)


def file_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(files, bytes, newest change) below a path, which differ once a table was written anew."""
    files, target = _file(spark, path)
    listed, found = files.listFiles(target, True), []
    while listed.hasNext():
        entry = listed.next()
        found.append((entry.getLen(), entry.getModificationTime()))
    return len(found), sum(size for size, _ in found), max((at for _, at in found), default=0)

"""A table kept as numbered, immutable versions in one folder.

A new state is written to a fresh ``v<number>`` folder; Spark's commit marker
(``_SUCCESS``) makes it visible. A job stopped half-way leaves an unmarked folder that
readers ignore, so rerunning it finishes with the same table. Nothing is overwritten in
place, which lets a merge read the old version while it writes the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whichever file system Spark finds it."""
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers under ``path``, ascending."""
    fs, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:08d}"


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The latest committed version, or None when there is none yet."""
    vs = versions(spark, path)
    if not vs:
        return None
    return spark.read.schema(schema).parquet(version_path(path, vs[-1]))


def commit(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as the next version (or ``version``) and return it read back."""
    spark = df.sparkSession
    if version is None:
        vs = versions(spark, path)
        version = (vs[-1] + 1) if vs else 1
    target = version_path(path, version)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)

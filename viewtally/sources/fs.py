"""Small file-system helpers over Hadoop's FileSystem, so the same code works
on local disk, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs = _fs(spark, path)
    p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty if it is absent."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return bool(_fs(spark, src).rename(_path(spark, src), _path(spark, dst)))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path.  Callers only pass paths they created in the same run."""
    _fs(spark, path).delete(_path(spark, path), True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a sibling, then rename it
    to ``path``, which must not exist yet."""
    import uuid

    fs = _fs(spark, path)
    tmp = _path(spark, f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, _path(spark, path)):
        raise OSError(f"could not create {path}; it may already exist")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def file_count(spark: SparkSession, path: str, suffix: str = "") -> int:
    """Number of data files directly in a folder (hidden files excluded)."""
    return sum(
        1
        for n in list_names(spark, path)
        if not n.startswith(("_", ".")) and n.endswith(suffix)
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint location for one run.

    The cluster names its shared folder in ``spark.checkpoint.dir``; jobs that
    must write intermediate tables put them there, never on local disk.
    """
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        base = checkpoint
    path = f"{base.rstrip('/')}/viewtally/{name}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path

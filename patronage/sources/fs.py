"""Folder listing through Hadoop's FileSystem, so the same code works on any store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders (not starting with '_' or '.')."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True if the folder directly holds visible files or key=value partition folders."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if st.isFile() or "=" in name:
            return True
    return False


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files in a folder; none if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = ((st.isFile(), st.getPath().getName()) for st in fs.listStatus(p))
    return sorted(name for is_file, name in found if is_file and not name.startswith(("_", ".")))


def move_file(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file to another folder of the same store."""
    fs, source = _fs(spark, path)
    if not fs.rename(source, _fs(spark, f"{folder}/{path.rsplit('/', 1)[-1]}")[1]):
        raise OSError(f"could not move {path} to {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; fails if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Folders that this process made; nothing outside them is ever deleted.
_made: set[str] = set()


def make_dir(spark: SparkSession, path: str) -> str:
    """Make a new folder, which ``delete`` may remove again in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p) or not fs.mkdirs(p):
        raise OSError(f"could not make the folder {path}")
    _made.add(path.rstrip("/"))
    return path.rstrip("/")


def is_own(path: str) -> bool:
    """Whether the path is, or lies in, a folder that this run made."""
    parts = path.rstrip("/").split("/")
    return any("/".join(parts[:i]) in _made for i in range(1, len(parts) + 1))


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder that this run made."""
    if not is_own(path):
        raise PermissionError(f"{path} was not made by this run")
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))

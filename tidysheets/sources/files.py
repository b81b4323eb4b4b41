"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

PIECE_BYTES = 4 * 2**20


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(fs.getFileStatus(hadoop_path).getLen())).decode(
            "utf-8"
        )
    finally:
        stream.close()


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file. Bytes are sent in chunks because the JVM holds several copies of each write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for offset in range(0, len(content), PIECE_BYTES):
            stream.write(content[offset : offset + PIECE_BYTES])
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.unfinished", text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".unfinished"), hadoop_path):
        raise OSError(f"Could not create {path}")


def list_folder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numbers of entries named `<prefix><number>`. The listing is fetched from the JVM as one string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    return sorted(map(int, re.findall(rf"/{re.escape(prefix)}([0-9]+)[,}}]", listing)))


def data_files(
    spark: SparkSession, folder: str, depth: int
) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each Spark part file `depth` directory levels below `folder`."""
    fs, pattern = _resolve_hadoop_path(
        spark, posixpath.join(escape_glob(folder), *"*" * depth, "part-*")
    )
    for status in fs.globStatus(pattern) or ():
        yield status.getPath().toString(), status.getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, raising `FileExistsError` if it already exists or cannot be created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Could not create {path} as a new folder")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete a single file. The same restriction as for `remove_folder` applies."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, False)

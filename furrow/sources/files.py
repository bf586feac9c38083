"""File utilities that use the Hadoop FileSystem API to support any location Spark can read."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_FILE_SIZE_SAMPLE_COUNT = 200


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of `df` from metadata only, sampling if there are many files."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sizes = []
    for uri in files[:: len(files) // _FILE_SIZE_SAMPLE_COUNT + 1]:
        file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
        sizes.append(file_system.getFileStatus(hadoop_path).getLen())
    return sum(sizes) * len(files) // max(1, len(sizes))


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or rewritten. Reads only metadata."""
    if not paths:
        return ""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.selectExpr(
        "lower(hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0)))"
    ).first()[0]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a progress marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def to_safe_path_segment(name: str) -> str:
    """Percent-encode a name from the input data as a single path segment to prevent path traversal."""
    if not name:
        raise ValueError("a folder name cannot be empty")
    return re.sub(
        r"[^\w \-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", name
    )

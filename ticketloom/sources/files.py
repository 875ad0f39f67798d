"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# At this many files and directories, per-entry JVM calls take as long as a Spark listing job.
MAX_DIRECT_ENTRIES = 100

_FINGERPRINT_DIGITS = 15

# File names that Spark readers ignore, such as _SUCCESS.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def digest(*values: object) -> str:
    """Return a short, deterministic hash of JSON-serializable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:16]


class HadoopFileSystem:
    """Access local, HDFS and object-store paths using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def fingerprint(self, path: str) -> str | None:
        """Return a hash of the file metadata at or under the path, or None if it does not exist.

        The hash covers the name, size and modification time of every non-empty, non-hidden file.
        Small listings run on the driver and large ones in a Spark job; both give the same result.
        """
        fs, root = self._locate(path)
        if not fs.exists(root):
            return None

        def walk(folder: object, prefix: str) -> Iterator[tuple[str, object]]:
            for status in fs.listStatus(folder):
                child = status.getPath()
                if not _HIDDEN_FILE_PATTERN.fullmatch(name := child.getName()):
                    is_dir = status.isDirectory()
                    yield f"{prefix}/{name}", None if is_dir else status
                    if is_dir:
                        yield from walk(child, f"{prefix}/{name}")

        root_status = fs.getFileStatus(root)
        listing = islice(walk(root, ""), MAX_DIRECT_ENTRIES + 1)
        entries = list(listing) if root_status.isDirectory() else [("", root_status)]
        if len(entries) > MAX_DIRECT_ENTRIES:
            return digest(self._sum_of_marks(root_status.getPath().toString()))
        hash_sum = 0
        for name, file in entries:
            if file and (size := file.getLen()):
                file_hash = hashlib.sha1(
                    f"{name} {size} {file.getModificationTime()}".encode()
                )
                hash_sum += int(file_hash.hexdigest()[:_FINGERPRINT_DIGITS], 16)
        return digest(hash_sum)

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        self._made.add(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        """Create a directory, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        self._made.add(path)

    def remove_if_own(self, path: str) -> None:
        """Delete a file or directory only if this instance created it."""
        if path in self._made:
            self._made.remove(path)
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    def _sum_of_marks(self, root: str) -> int:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        rel_path = F.substr("path", F.lit(len(root) + 1))
        hash_hex = F.sha1(
            F.concat_ws(" ", rel_path, "length", F.unix_millis("modificationTime"))
        )
        hash_num = F.conv(F.left(hash_hex, F.lit(_FINGERPRINT_DIGITS)), 16, 10).cast(
            "decimal(28)"
        )
        files = reader.load(literal_path(root)).filter("length > 0")
        return int(files.agg(F.sum(hash_num)).first()[0] or 0)

    def _locate(self, path: str) -> tuple:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

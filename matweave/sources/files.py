"""Folder listing and small text file I/O on any file system available to the Spark session."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers do not expand them."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the session's Hadoop file systems. Bulk data goes through Spark's I/O instead."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, hadoop_path

    def _locate_unchecked(self, path: str):
        """Like ``_locate``, but bypass the local checksum layer, which does not support append."""
        fs, hadoop_path = self._locate(path)
        is_local = fs.getUri().getScheme() == "file"
        return (fs.getRawFileSystem() if is_local else fs), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def uri(self, path: str) -> str:
        """Return the qualified URI of ``path`` as it appears in a scan's ``_metadata.file_path``."""
        fs, hadoop_path = self._locate(path)
        return self._path(fs.makeQualified(hadoop_path).toString()).toUri().toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate_unchecked(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def append_text(self, path: str, text: str) -> None:
        """Append ``text`` to a file, creating it if needed. On object stores the file is rewritten."""
        fs, hadoop_path = self._locate_unchecked(path)
        if not fs.exists(hadoop_path):
            stream = fs.create(hadoop_path, False)
        elif fs.hasPathCapability(hadoop_path, "fs.capability.paths.append"):
            stream = fs.append(hadoop_path)
        else:
            text = self.read_text(path) + text
            stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def own_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named folder under ``parent``."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        return OwnFolder(path, *self._locate(path))


class OwnFolder:
    """A temporary folder owned by this process. The process must not delete any other kind of folder."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._location = hadoop_path

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

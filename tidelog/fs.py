"""Small file-system operations on any Hadoop path (local, HDFS, object stores).

Table data is always read and written through Spark. These helpers only handle the few
metadata files a table keeps beside its data: the table description, its log entries, the
move of a commit's files and the writer lock.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import SparkSession

# A local file system looks whether a file exists before it creates it; with this lock, threads of one
# application cannot both create it in between.
_CREATING = threading.Lock()


class HadoopFS:
    """A thin handle on the Hadoop FileSystem of a session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._resolve(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> bool:
        fs, s = self._resolve(src)
        _, d = self._resolve(dst)
        return bool(fs.rename(s, d))

    def delete(self, path: str, recursive: bool = True) -> None:
        """Delete a path. Callers only pass paths they created in the same run."""
        fs, p = self._resolve(path)
        fs.delete(p, recursive)

    def list_names(self, path: str) -> list[str]:
        """Names of the entries of a folder; an absent folder has none."""
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def write_text(self, path: str, text: str, overwrite: bool = False) -> bool:
        """Write a small text file. With ``overwrite=False`` an existing file is left alone
        and False is returned, which makes the call usable as a lock."""
        fs, p = self._resolve(path)
        try:
            with _CREATING:
                out = fs.create(p, overwrite)
        except Exception as exc:  # FileAlreadyExistsException from the JVM
            if "AlreadyExists" in str(exc) or "already exists" in str(exc):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, path: str) -> str:
        fs, p = self._resolve(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read_json(self, path: str):
        return json.loads(self.read_text(path))

    def write_json(self, path: str, value, overwrite: bool = False) -> bool:
        return self.write_text(path, json.dumps(value, sort_keys=True), overwrite=overwrite)

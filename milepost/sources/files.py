"""Basic file operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

from milepost.functions.clock import MICROSECOND_TIMESTAMP_FORMAT

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
}

# UUIDs in the names generated by this process. Only paths containing one are ever deleted.
_OWN_NAMES: set[str] = set()


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = spark._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    def create(self, name: str = "") -> str:
        """Create the directory or a subdirectory if it is missing, and return ``self.path``."""
        self._fs.mkdirs(self._child(name))
        return self.path

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._fs.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names of the directory or a subdirectory, in sorted order."""
        if not self.holds(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        )

    def find(self, *patterns: str) -> list[str]:
        """Return sorted relative paths matching any of the globs, which must have equal depth."""
        statuses = patterns and self._fs.globStatus(
            self._child("{" + ",".join(patterns) + "}")
        )
        if not statuses:
            return []
        # Fetch all paths as a single string, because each Py4J round trip is slow.
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        text = (
            getattr(self._java, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = patterns[0].count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in text.split("\n"))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    @staticmethod
    def new_name(prefix: str) -> str:
        """Generate a unique name for a new entry and register it as owned by this process."""
        unique_id = uuid.uuid4().hex
        _OWN_NAMES.add(unique_id)
        return f"{prefix}-{unique_id}"

    def remove_own(self, name: str) -> bool:
        """Delete ``name`` if it is at or under a path this process owns. Return True if deleted."""
        if _OWN_NAMES.isdisjoint(re.split("[-/]", name)):
            return False
        return self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

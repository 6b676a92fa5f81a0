"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession

# Files and directories created by this process. Nothing outside these paths is ever deleted.
_created_paths: set[str] = set()


class HadoopFileSystem:
    """File operations using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        apache = spark.sparkContext._jvm.org.apache
        self._path = apache.hadoop.fs.Path
        self._io = apache.commons.io.IOUtils

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Return the entry names in ``directory``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]

    def modification_seconds(self, directory: str) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, per the file system's clock."""
        fs, hadoop_path = self._locate(directory)
        entries = fs.listStatus(hadoop_path)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self, path: str) -> None:
        """Create an empty file, overwriting an existing one only if this process created it."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, path in _created_paths).close()
        _created_paths.add(path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a temp file and rename it to ``path``. Return ``False`` if ``path`` exists."""
        fs, target = self._locate(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.exists(target) and fs.rename(temp_path, target):
            _created_paths.add(path)
            return True
        fs.delete(temp_path, False)
        return False

    def new_folder(self, parent: str, prefix: str, *, temporary: bool = False) -> str:
        """Create a uniquely named directory, deleted on application exit if ``temporary``."""
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)
        if temporary:
            fs.deleteOnExit(hadoop_path)
        _created_paths.add(directory)
        return directory

    def written_partitions(self, directory: str, column: str) -> dict[int, int]:
        """Return bytes per partition written to a ``new_folder``, sorted by ``column`` value."""
        fs, hadoop_path = self._locate(directory)
        sizes = {}
        for entry in fs.listStatus(hadoop_path):
            partition = entry.getPath()
            name = partition.getName()
            if name.startswith(f"{column}="):
                sizes[int(name.partition("=")[2])] = fs.getContentSummary(
                    partition
                ).getLength()
                if directory in _created_paths:
                    _created_paths.add(f"{directory}/{name}")
        return dict(sorted(sizes.items()))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory within one file system."""
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def is_own(self, path: str) -> bool:
        """Return whether this process created ``path`` and may therefore delete it."""
        return path in _created_paths

    def remove_own(self, path: str) -> bool:
        """Recursively delete ``path`` if this process created it; otherwise return ``False``."""
        if not self.is_own(path):
            return False
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        subpaths = [
            created
            for created in _created_paths.copy()
            if created.startswith(f"{path}/")
        ]
        _created_paths.difference_update([path, *subpaths])
        return True

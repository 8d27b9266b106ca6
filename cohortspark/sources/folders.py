"""Folder operations using the same Hadoop file system and credentials as Spark."""

import os
import uuid

from pyspark.sql import SparkSession

# Sets the shared root for local sessions without ``spark.checkpoint.dir``. Falls back to the warehouse directory.
LOCAL_DIR_ENV_VAR = "COHORTSPARK_LOCAL_DIR"

# (application ID, path) of each folder owned by this process. Nothing outside these folders is ever deleted.
_started: set[tuple[str, str]] = set()


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark reports file paths."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        if not self.exists():
            return []
        # Fetch all paths as one string to avoid several JVM round trips per name.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._location)
        )
        joined = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def numbered(self) -> list[str]:
        """Return the names of the numbered subfolders, newest first."""
        return sorted(
            (name for name in self.names() if name.isdecimal()), key=int, reverse=True
        )

    def next_number(self) -> str:
        """Return the next sequential subfolder name not used by any earlier write, including incomplete ones."""
        existing = self.numbered()
        return f"{int(existing[0]) + 1 if existing else 1:06d}"

    def start(self, name: str) -> "Folder":
        """Register a subfolder as owned by this run and return it. It must not already exist."""
        folder = self / name
        if folder.exists():
            raise FileExistsError(folder.path)
        _started.add((self.spark.sparkContext.applicationId, folder.path))
        return folder

    def remove_if_own(self) -> bool:
        """Recursively delete this path if this run owns it, and return whether it was deleted."""
        app_id = self.spark.sparkContext.applicationId
        path = self.path
        while path and (app_id, path) not in _started:
            path = path.rpartition("/")[0]
        return bool(path) and self._system.delete(self._location, True)

    def count_files(self, pattern: str) -> int:
        return len(
            self._system.listStatus(
                self._location, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
            )
        )

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it does not exist."""
        file_path = self._location.suffix(f"/{name}")
        if not self._system.exists(file_path):
            return None
        stream = self._system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._location.suffix(f"/{name}.{uuid.uuid4().hex}.draft")
        file_path = self._location.suffix(f"/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, file_path):
            raise OSError(f"could not write {self.path}/{name}")


def new_shared_folder(
    spark: SparkSession, purpose: str, temporary: bool = False
) -> Folder:
    """Name an unused folder under ``spark.checkpoint.dir``, where every executor can reach it.

    A ``temporary`` one is removed when the application ends.
    """
    root = Folder(spark, _get_shared_root(spark))
    name = f"{purpose}-{uuid.uuid4().hex}"
    if not temporary:
        return root / name
    folder = root.start(name)
    folder._system.mkdirs(folder._location)
    folder._system.deleteOnExit(folder._location)
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (
        os.environ.get(LOCAL_DIR_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/cohortspark"
    )

"""File and directory helpers for whichever file system Spark is configured to use."""

import re
from collections.abc import Sequence
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.runtime import create_local_df


class Location:
    """A path on a Hadoop file system. Provides no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def relative(self, uri_column: str) -> Column:
        """Convert a column of URIs to paths relative to this directory."""
        depth = self._files.makeQualified(self._path).depth()
        return F.regexp_replace(
            uri_column, rf"^[^:/]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
        )

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return a PyArrow file system and path that executor tasks can use to open files."""
        return FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", self.absolute()), safe="/:@")
        )

    def children(self) -> list[str]:
        """List a directory's entry names, a file's own name, or nothing if the path is missing."""
        if not self.is_folder():
            return [self._path.getName()] if self.exists() else []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        array_utils = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils")
        listing = array_utils.toString(
            file_util.stat2Paths(self._files.listStatus(self._path))
        )
        return f",{listing[1:-1]}".split(f",{self.absolute()}/")[1:]

    def move_child(self, name: str, target_dir: "Location") -> None:
        """Move the entry ``name`` into ``target_dir``, where it must not already exist."""
        target = self._new_path(target_dir._path, name)
        if not target_dir.exists():
            self._files.mkdirs(target_dir._path)
        source = self._new_path(self._path, name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(
                f"cannot move {name} from {self.absolute()} to {target_dir.absolute()}"
            )

    def read_note(self) -> str:
        """Return the text written by :meth:`write_note`, or an empty string if there is no file."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Overwrite the file with a short string, skipping the write if it is unchanged."""
        if self.read_note() == text:
            return
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def read_text_files(
    spark: SparkSession, root: str, pattern: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Read each matching file under ``root`` as a row with its relative ``path`` and full ``body``.

    Only the subdirectories in ``folders`` are listed, and missing ones are skipped.
    """
    root_dir = Location(spark, root)
    if not root_dir.exists():
        raise FileNotFoundError(f"there is no folder {root}")
    paths = [
        path
        for folder in folders
        if Location(spark, path := f"{root}/{folder}").exists()
    ]
    if not paths:
        return create_local_df(spark, [], "path string, body string")
    files = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select(
        root_dir.relative("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
    )

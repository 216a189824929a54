"""Single files and folders in the store that Spark writes to, whichever Hadoop file system that is."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Names, small texts and moves; data itself is read and written by Spark's tasks."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self._conf), place

    def exists(self, path: str) -> bool:
        system, place = self._at(path)
        return system.exists(place)

    def names(self, folder: str) -> list[str]:
        """What a folder holds, in order; nothing if there is no such folder."""
        system, place = self._at(folder)
        return sorted(s.getPath().getName() for s in system.listStatus(place)) if system.exists(place) else []

    def size(self, path: str) -> int:
        system, place = self._at(path)
        return system.getContentSummary(place).getLength()

    def read_text(self, path: str) -> str:
        system, place = self._at(path)
        stream = system.open(place)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file whole: readers see the old one or the new one."""
        folder, _, name = path.rpartition("/")
        hidden = f"{folder}/.{name}.new"
        system, place = self._at(hidden)
        stream = system.create(place, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.replace(hidden, path)

    def replace(self, source: str, target: str) -> None:
        """Give a file another name in one step, in place of any file that has it."""
        fs = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(fs.Options.Rename, 1)
        options[0] = fs.Options.Rename.OVERWRITE
        system, place = self._at(source)
        fs.FileContext.getFileContext(system.makeQualified(place).toUri(), self._conf).rename(
            system.makeQualified(place), system.makeQualified(fs.Path(target)), options)

    def remove_made(self, path: str) -> None:
        """Delete a file or folder that the caller has made itself in this run."""
        system, place = self._at(path)
        system.delete(place, True)

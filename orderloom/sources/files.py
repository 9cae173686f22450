"""File utilities built on the Hadoop FileSystem API, so they work with any path that Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. ``path`` is fully qualified, so it is safe to persist."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._file_system.makeQualified(self._to_path(path)).toString()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        return self._file_system.exists(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._to_path(self.path))
        )

    def create(self) -> None:
        """Create the folder. Raises ``FileExistsError`` if it exists and is not empty."""
        if self.names():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._to_path(self.path))

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        with closing(self._file_system.create(self._child(name), False)) as stream:
            stream.write(content)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, content: str) -> None:
        """Create a small UTF-8 file. Fails if it exists."""
        self.write_bytes(name, content.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``FileExistsError`` if ``new_name`` already exists."""
        if self._file_system.exists(self._child(new_name)):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._file_system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")


def uri_to_path(spark: SparkSession, uri: str) -> str:
    """Convert a percent-encoded file URI from Spark to the format used by ``Folder.path``."""
    return Folder(
        spark,
        spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString(),
    ).path


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in a Parquet file, which is its maximum scan parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path_cls = spark._jvm.org.apache.hadoop.fs.Path
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path_cls(spark._jvm.java.net.URI(uri)), spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()

"""Small-file I/O and directory listings on any Hadoop-compatible file system (HDFS, S3, local)."""

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_CALL = 2**20


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def absolute(self, path: str) -> str:
        """Return ``path`` fully qualified with its scheme and authority, so it resolves identically everywhere."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a URI, with special characters escaped."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def extent(self, directory: str) -> list[int]:
        """Return the recursive file count and total size in bytes of a directory."""
        summary = self._system.getContentSummary(self._path(directory))
        return [summary.getFileCount(), summary.getLength()]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return b"".join(iter(lambda: stream.readNBytes(_BYTES_PER_CALL), b""))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically, writing in chunks to limit JVM memory use."""
        temp_path = f"{path}.pending"
        stream = self._system.create(self._path(temp_path), False)
        try:
            for offset in range(0, len(content), _BYTES_PER_CALL):
                stream.write(content[offset : offset + _BYTES_PER_CALL])
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path, size and modification time of each data file under ``path``."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a digest of the file metadata that ``list_data_files`` returns for ``path``."""
    file_count, digest = (
        list_data_files(spark, path)
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )
    return f"{file_count}:{digest}"

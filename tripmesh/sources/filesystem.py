"""File system operations not covered by Spark's readers and writers. This module never deletes data."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from tripmesh.functions.sql import collect_aggregates

_UNSAFE_NAME_PATTERN = re.compile(r"^[._]|\.(?!(csv|shp|shx|dbf|prj|cpg)$)")


class HadoopDirectory:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory does not exist."""
        statuses = self._files.globStatus(self._to_path(self._root, f"{prefix}*"))
        if not statuses:
            return []
        # Fetch all paths as one string: a Py4J call per entry would slow streaming jobs as versions accumulate.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[
            1:-1
        ]
        return sorted(
            f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def exists(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._files.isDirectory(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists. Unlike a listing, this takes constant time."""
        return self._files.exists(self._to_path(self._root, name))

    def qualified_path(self) -> str:
        """Return the absolute path, including its URI scheme."""
        return self._files.makeQualified(self._root).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._root).getLength()

    def fingerprint(self) -> list:
        """Return the path, file count, size and modification time, for detecting changes to an input."""
        summary = self._files.getContentSummary(self._root)
        modification_time = self._files.getFileStatus(self._root).getModificationTime()
        return [
            self.path,
            summary.getFileCount(),
            summary.getLength(),
            modification_time,
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._to_path(self._root, f"_draft-{uuid.uuid4().hex}")
        target_path = self._to_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, which determines the order in which a file stream processes it."""
        self._files.setTimes(self._to_path(self._root, name), epoch_millis, -1)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each row's binary `content` to `<output_dir>/<subfolder>/<file_name>`. `output_dir` must be empty.

    Names are percent-encoded to prevent path traversal and to keep files from being treated as hidden or
    compressed. Executors move each file into place once it is complete, so task retries are idempotent.
    Returns the number of files written.
    """
    target_dir = HadoopDirectory(files_df.sparkSession, output_dir)
    if target_dir.names(""):
        raise FileExistsError(f"{output_dir} is not empty")
    root_uri = target_dir.qualified_path().replace("s3a:", "s3:", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(quote(root_uri, safe=":/@"))
        for batch in batches:
            for row in batch.to_pylist():
                parent_dir = f"{base_path}/{_encode_file_name(row['subfolder'])}"
                temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(row["content"])
                fs.move(
                    temp_path, f"{parent_dir}/{_encode_file_name(row['file_name'])}"
                )
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = files_df.select("subfolder", "file_name", "content").mapInArrow(
        write_batches, "files bigint"
    )
    file_count = collect_aggregates(counts_df, files="coalesce(sum(files), 0)").files
    target_dir.create_text(f"_delivery-{uuid.uuid4().hex}", f"{file_count} files\n")
    return file_count


def _encode_file_name(name: str) -> str:
    return _UNSAFE_NAME_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", quote(name, safe="")
    )

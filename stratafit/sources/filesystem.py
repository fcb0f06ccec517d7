"""Metadata operations on any Spark-accessible file system. Table data is never read or written here."""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Matches the entries of a Spark output directory: markers, checksums, part files and partitions.
SPARK_OUTPUT_PATTERN = re.compile(r"_.*|\..*\.crc|\.spark-staging-.*|part-\d+.*|\w+=.*")


class SharedPath:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def overlaps(self, other: str) -> bool:
        """Return whether the paths are equal or one contains the other."""
        paths = (
            f"{str(path).rstrip('/')}/"
            for path in (self, SharedPath(self._spark, other))
        )
        shorter, longer = sorted(paths, key=len)
        return longer.startswith(shorter)

    def glob(self) -> dict[str, bool]:
        """Expand this glob pattern into a ``{path: is_directory}`` mapping."""
        matches = self._files.globStatus(self._path) or []
        return {match.getPath().toString(): match.isDirectory() for match in matches}

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it is not a directory."""
        if not self._files.isDirectory(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        """Rename this file or directory. The target must not already exist."""
        destination = SharedPath(self._spark, target)
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this file or directory recursively."""
        self._files.delete(self._path, True)


def task_path(qualified: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``str(SharedPath(...))`` to an Arrow file system and path for use in tasks."""
    scheme, _, path = qualified.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe=':/@')}")


@contextmanager
def replacing(spark: SparkSession, *paths: str) -> Iterator[list[str]]:
    """Yield a staging path next to each output and commit them all if the ``with`` block succeeds.

    On failure, the outputs are left unchanged. A replaced output is kept next to the new one as
    ``<name>.replaced-<run>``, for rollback or cleanup by a retention policy.
    """
    run_id = uuid.uuid4().hex[:12]
    targets = [str(SharedPath(spark, path)) for path in paths]
    for target in targets:
        require_replaceable(spark, target)
    staging_paths = [f"{target}.writing-{run_id}" for target in targets]
    with ExitStack() as rollback:

        def move(source: str, destination: str) -> None:
            SharedPath(spark, source).rename(destination)
            rollback.callback(SharedPath(spark, destination).rename, source)

        for staging_path in staging_paths:
            rollback.callback(SharedPath(spark, staging_path).remove)
        yield staging_paths
        for staging_path, target in zip(staging_paths, targets, strict=True):
            if SharedPath(spark, target).exists():
                move(target, f"{target}.replaced-{run_id}")
            move(staging_path, target)
        rollback.pop_all()


def check_outputs(
    spark: SparkSession, inputs: list[str], outputs: list[str | None]
) -> None:
    """Fail fast if an output would overwrite an input, another output or unrelated files."""
    output_paths = [path for path in outputs if path]
    for index, output in enumerate(output_paths):
        for other in inputs + output_paths[:index]:
            if SharedPath(spark, output).overlaps(other):
                raise ValueError(f"the output {output} overlaps {other}")
        require_replaceable(spark, output)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the directory contains anything other than complete or partial Spark output."""
    for name in SharedPath(spark, path).children():
        if not SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise ValueError(f"{path} is not an earlier output, as it holds {name}")

"""File system operations that Spark's readers and writers don't provide, for any Hadoop URI."""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# By default, file streams skip files a week older than the newest one, which can drop backfills.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a file stream accepts, converting a single file to a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}" if fs.isFile(hadoop_path) else path


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those that Spark's readers treat as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, raising if the file system silently ignores the update."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)
    if fs.getFileStatus(hadoop_path).getModificationTime() != millis:
        raise OSError(
            f"the file system of {path} does not let modification times be set"
        )


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` if the write succeeds."""
    staging_path = f"{path.rpartition('/')[0]}/_pending-{uuid4().hex}"
    yield staging_path
    move(spark, staging_path, path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent``, and delete only that folder on exit."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, such as a schema."""
    with appearing_whole(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_or_write_text(
    spark: SparkSession, path: str, choose: Callable[[], str]
) -> str:
    """Read a small text file, first creating it from the result of ``choose()`` if it is missing."""
    if not exists(spark, path):
        write_text(spark, path, choose())
    return read_text(spark, path)

"""Utilities for folders, marker files and session scratch space on any Hadoop file system.

The library only deletes paths created by ``new_folder_path`` or ``create_file`` in this process.
"""

import io
import os
import re
import tempfile
import threading
import uuid
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_made_in_this_run: set[str] = set()
_applications_with_library: set[str] = set()
_rename_lock = threading.Lock()
_distribute_lock = threading.Lock()

# Name prefixes of the files and folders that Spark's writers create.
_SPARK_OUTPUT_PREFIXES = ("part-", "_temporary")
# On a mounted file system, Hadoop writes a checksum sidecar per file and omits it from listings.
_CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_name() -> str:
    """Return a random name that is unique across runs."""
    return uuid.uuid4().hex[:20]


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for a path, and the fully qualified path."""
    return _resolve_hadoop_path(spark.sparkContext, path)


# Cached because each step is a JVM call, and a flush resolves the same few paths many times.
@lru_cache(maxsize=1024)
def _resolve_hadoop_path(context: SparkContext, path: str):
    hadoop_path = _java_class(context, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


@lru_cache(maxsize=8)
def _java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


@lru_cache(maxsize=1024)
def _qualified_path_string(context: SparkContext, path: str) -> str:
    return _resolve_hadoop_path(context, path)[1].toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    return _qualified_path_string(spark.sparkContext, path)


def java_uri(spark: SparkSession, path: str):
    """Return the qualified path as a Java URI object."""
    return _get_fs_and_path(spark, path)[1].toUri()


def _mounted(spark: SparkSession, path: str) -> Path | None:
    """Return a local Path for a ``file:`` path, else None. Direct I/O avoids slow JVM calls."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return Path(rest) if scheme == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    if local_path := _mounted(spark, path):
        return local_path.exists()
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_all_names(spark: SparkSession, folder: str) -> list[str]:
    if not exists(spark, folder):
        return []
    if local_path := _mounted(spark, folder):
        return sorted(
            name
            for name in os.listdir(local_path)
            if not _CHECKSUM_FILE_PATTERN.fullmatch(name)
        )
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    paths = _java_class(spark.sparkContext, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not paths:
        return []
    # Serialize the listing as {path,path} in the JVM to keep the number of JVM calls constant.
    serialized = _java_class(
        spark.sparkContext, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return sorted(
        f",{serialized[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    return [
        name
        for name in _list_all_names(spark, folder)
        if not name.startswith((".", "_"))
    ]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden subfolders."""
    resolved = {
        name: _get_fs_and_path(spark, f"{folder}/{name}")
        for name in list_names(spark, folder)
    }
    return [
        name
        for name, (file_system, path) in resolved.items()
        if file_system.isDirectory(path)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if exists(spark, path)
        else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    if local_path := _mounted(spark, path):
        return local_path.read_bytes().decode()
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def open_file(spark: SparkSession, path: str) -> io.IOBase:
    """Open a file on the driver for small random-access reads, such as reading its footer."""
    local_path = _mounted(spark, path)
    return local_path.open("rb") if local_path else _HadoopReader(spark, path)


class _HadoopReader(io.RawIOBase):
    def __init__(self, spark: SparkSession, path: str):
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        self._size = file_system.getFileStatus(hadoop_path).getLen()
        self._stream = file_system.open(hadoop_path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def read(self, size: int = -1) -> bytes:
        self._stream.seek(self._position)
        content = bytes(self._stream.readNBytes(self._size if size < 0 else size))
        self._position += len(content)
        return content

    def __exit__(self, *exc_info) -> None:
        self._stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a UTF-8 text file with ``create_file``."""
    return create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file. If the path exists, leave it unchanged and return False.

    On HDFS and on mounted file systems, exactly one concurrent writer succeeds. Elsewhere this
    is only guaranteed among the threads of a single process.
    """
    path = qualify_path(spark, path)
    if local_path := _mounted(spark, path):
        created = _link_into_place(local_path, content)
    else:
        created = _rename_into_place(spark, path, content)
    if created and not is_owned_path(path):
        _made_in_this_run.add(path)
    return created


def _link_into_place(path: Path, content: bytes) -> bool:
    """Create the file via a hard link, which fails if it exists; a rename would overwrite it."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".draft-{unique_name()}")
    temp_path.write_bytes(content)
    try:
        os.link(temp_path, path)
        return True
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()


def _rename_into_place(spark: SparkSession, path: str, content: bytes) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{unique_name()}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    with _rename_lock:
        if not file_system.exists(hadoop_path) and file_system.rename(
            temp_path, hadoop_path
        ):
            return True
    file_system.delete(temp_path, False)
    if not file_system.exists(hadoop_path):
        raise OSError(f"cannot create {path}")
    return False


def get_or_record_decision(spark: SparkSession, path: str, proposal: str) -> str:
    """Persist ``proposal`` if absent and return the stored text, so reruns get the first value."""
    created = not exists(spark, path) and create_text(spark, path, proposal)
    return proposal if created else read_text(spark, path)


def new_folder_path(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a unique folder path owned by this process. The first write creates the folder."""
    path = qualify_path(spark, f"{parent}/{prefix}{unique_name()}")
    _made_in_this_run.add(path)
    return path


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def is_created_by_process(spark: SparkSession, path: str) -> bool:
    """Return whether this process created the path or one of its ancestors.

    Only paths from ``new_folder_path`` and ``create_file`` are tracked.
    """
    return is_owned_path(qualify_path(spark, path))


def is_owned_path(qualified_path: str) -> bool:
    """Like ``is_created_by_process``, but for an already qualified path."""
    parts = qualified_path.split("/")
    return any(
        "/".join(parts[:length]) in _made_in_this_run
        for length in range(len(parts) + 1)
    )


def discard(spark: SparkSession, path: str) -> None:
    """Delete a file or folder if this process created it; otherwise do nothing."""
    if is_created_by_process(spark, path):
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)
        _made_in_this_run.discard(hadoop_path.toString())


def move_folder(spark: SparkSession, own_folder: str, parent: str, prefix: str) -> str:
    """Move a folder this process created to a unique path under ``parent``; return that path."""
    if not is_created_by_process(spark, own_folder):
        raise ValueError(f"{own_folder} was not made by this process")
    path = new_folder_path(spark, create_folder(spark, parent), prefix)
    file_system, source = _get_fs_and_path(spark, own_folder)
    if not file_system.rename(source, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"cannot move {own_folder} to {path}")
    return path


def has_spark_output(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder directly contains any Spark output."""
    return any(
        name.startswith(_SPARK_OUTPUT_PREFIXES)
        for name in _list_all_names(spark, folder)
    )


def discard_output(spark: SparkSession, folder: str) -> None:
    """``discard`` the Spark output in a folder, and the folder itself if nothing else is in it."""
    names = _list_all_names(spark, folder)
    output_paths = [
        f"{folder}/{name}" for name in names if name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    for path in [folder] if len(output_paths) == len(names) else output_paths:
        discard(spark, path)


def _delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, create_folder(spark, own_folder))
    file_system.deleteOnExit(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = new_folder_path(
            spark, Path(tempfile.gettempdir()).as_uri(), "querytrail-"
        )
        _delete_on_exit(spark, folder)
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the shared folder, deleted on exit if checkpoint cleanup is enabled."""
    path = new_folder_path(spark, shared_folder(spark), f"{purpose}-")
    if (
        spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", "false")
        == "true"
    ):
        _delete_on_exit(spark, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to the shared folder so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Checkpoint a large result by writing it to a new folder and reading it back.

    The output is compressed, and upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(folder)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers so they can import it, wherever it is installed."""
    context = spark.sparkContext
    with _distribute_lock:
        if context.applicationId not in _applications_with_library:
            context.addPyFile(_build_library_zip(spark))
            _applications_with_library.add(context.applicationId)


def _build_library_zip(spark: SparkSession) -> str:
    package = Path(__file__).resolve().parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'library')}/{package.name}-{unique_name()}.zip"
    create_file(spark, path, content.getvalue())
    return path

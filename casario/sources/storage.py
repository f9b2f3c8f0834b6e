"""Path and working folder utilities for any Hadoop-compatible file system."""

import logging
import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from casario.errors import InputError

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# The file that marks a table as complete, and the option that enables it even on clusters that
# disable it by default.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder, which may be a URI."""
    return posixpath.join(folder, *segments)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that equivalent paths compare equal."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """An unused folder that all executors can reach, below ``spark.checkpoint.dir``.

    Without that setting only a single-machine session may go on, in a temporary folder.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return join_path(base_dir, "casario", f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a new shared folder."""
    if not output_dir:
        output_dir = new_shared_folder(spark, "output")
        logger.info("Writing to %s", output_dir)
    return output_dir


def resolve_separate_output_folder(
    spark: SparkSession, output_dir: str | None, data_dir: str
) -> str:
    """Resolve the output folder, rejecting `data_dir`, for jobs that reuse input table names."""
    folder = resolve_output_folder(spark, output_dir)
    if qualify_path(spark, folder) == qualify_path(spark, data_dir):
        raise InputError("The output would overwrite the tables that it is read from")
    return folder


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of a job's single output within its resolved output folder."""
    return join_path(resolve_output_folder(spark, output_dir), name)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return it read back from storage."""
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = new_shared_folder(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch folder and read them back.

    This truncates lineage, and the result survives executor loss. Spark also knows its size, so
    it can choose a broadcast join before it starts to shuffle the other side.
    """
    return store(rows, create_scratch_folder(rows.sparkSession))


class ScratchTable:
    """Like `materialize`, but removable, for `rows` too large to keep until the application exits."""

    def __init__(self, rows: DataFrame):
        self._folder = create_scratch_folder(rows.sparkSession)
        self.rows = store(rows, self._folder)

    def remove(self) -> None:
        """Delete this table's scratch folder."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)

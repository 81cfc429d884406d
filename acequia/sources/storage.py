"""Utilities for Hadoop-compatible file systems and for temporary data in the cluster's shared directory."""

import hashlib
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
VERSION_PREFIX = "version="
SUCCESS_MARKER = "_SUCCESS"
PATHS_PER_TASK = 5_000
# Clusters may disable the _SUCCESS marker, but resuming and atomic publishing rely on it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(folder: str, *names: str) -> str:
    """Append path components to a directory path."""
    return "/".join([folder.rstrip("/"), *names])


def sibling_path(path: str, suffix: str) -> str:
    """Return the path of a companion table next to an output, such as its quarantine table."""
    return f"{path.rstrip('/')}_{suffix}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a _SUCCESS marker, meaning its write completed."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a _SUCCESS marker to a directory that is not populated by a single write."""
    write_text_file(spark, join_path(folder, SUCCESS_MARKER))


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise JobError(f"cannot move {source} to {target}")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` equals or is nested under `folder`, comparing fully qualified paths."""

    def qualify(raw_path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return join_path(fs.makeQualified(hadoop_path).toString(), "")

    return qualify(path).startswith(qualify(folder))


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a directory that match a glob pattern. A missing directory yields an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URL of every input file of a DataFrame, including empty files, in a `path` column.

    Spark's file listing is parallelized inside the JVM, which keeps it out of Python and the query plan.
    """
    spark = df.sparkSession
    files = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        files, files.size() // PATHS_PER_TASK + 1, string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    ).toDF("path")


def version_path(folder: str, number: int) -> str:
    """Return the path of the given version in a versioned directory."""
    return join_path(folder, f"{VERSION_PREFIX}{number}")


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest complete version number in a directory, or -1 if there is none."""
    names = matching_names(spark, folder, f"{VERSION_PREFIX}*")
    versions = sorted(
        (int(name.removeprefix(VERSION_PREFIX)) for name in names), reverse=True
    )
    return next(
        (
            version
            for version in versions
            if is_complete(spark, version_path(folder, version))
        ),
        -1,
    )


def compute_fingerprint(
    spark: SparkSession, paths: list[str], settings: object = None
) -> str:
    """Return a short hash of the settings and the path, size and modification time of every file under `paths`."""

    def summarize_files(path: str) -> tuple | None:
        if not exists(spark, path):
            return None
        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        return tuple(
            files_df.agg(
                F.count("*"),
                F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
            ).first()
        )

    serialized = repr(([(path, summarize_files(path)) for path in paths], settings))
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors can access and which survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise JobError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    folder = folder or tempfile.mkdtemp(prefix="acequia-")
    # MLlib truncates the long lineage of boosting only if the SparkContext also has a checkpoint directory.
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared directory."""
    return join_path(get_shared_folder(spark), "acequia", f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a reused DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage, survives executor loss, and allows column pruning on later
    reads. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    df.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""File operations using the Hadoop FileSystem API, supporting local, HDFS and object-store URIs."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that it resolves identically on every node."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, creating parent directories. Fails if the file exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a file, or None if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in sorted order."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def get_checkpoint_path(checkpointed: DataFrame) -> str:
    """Return the checkpoint directory of a DataFrame returned directly by ``DataFrame.checkpoint``."""
    return checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()

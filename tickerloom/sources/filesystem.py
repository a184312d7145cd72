"""Path utilities built on the Hadoop FileSystem API, which supports any storage that Spark can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory containing more than marker files such as ``_SUCCESS``."""
    return any(
        status.isFile() or len(_glob(spark, f"{path}/[^_.]*")) > 0
        for status in _glob(spark, path)
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files, or 0 if it has none."""
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    paths = map(
        getattr(jvm, "org.apache.hadoop.fs.Path"),
        map(getattr(jvm, "java.net.URI"), df.inputFiles()),
    )
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()

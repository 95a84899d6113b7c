"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Serialize to "{path,path}" in the JVM, since one Py4J call per entry would take minutes for a large folder.
    child_paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(child_paths)[1:-1]
    return [
        child.rpartition("/")[2]
        for child in joined_paths.split(f",{qualify_path(spark, folder)}")
        if child
    ]


def read_file_head(spark: SparkSession, location: str, length: int) -> bytes:
    """Read the first ``length`` bytes of a file at most, decompressing it if its extension matches a codec."""
    fs, path = _resolve_hadoop_path(spark, location)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(path)
    with closing(
        codec.createInputStream(fs.open(path)) if codec else fs.open(path)
    ) as stream:
        return bytes(stream.readNBytes(length))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(bytearray(text.encode()))


def resolve_output_folder(spark: SparkSession, location: str, name: str) -> str:
    """Return ``location/name`` after checking that it is safe to overwrite: absent or containing only Spark output."""
    folder = f"{location}/{name}"
    for entry in list_child_names(spark, folder):
        if not entry.startswith(("part-", "_", ".")):
            raise FileExistsError(
                f"Refusing to replace {folder}: {entry} is not the output of a job"
            )
    return folder

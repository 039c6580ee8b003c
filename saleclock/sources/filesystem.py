"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, path = _resolve(spark, location)
    fs.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve(spark, location)
    _, temp_path = _resolve(
        spark, f"{path.getParent().toString()}/.{path.getName()}.draft"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs.rename(temp_path, path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark would use."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file or the recursive size of a folder, or 0 if it does not exist."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def list_input_files(df: DataFrame) -> list[str]:
    """List a DataFrame's input files, including empty ones, fetched from the JVM in one call."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    joined_paths = string_utils.join("\n", df._jdf.inputFiles())
    return joined_paths.split("\n") if joined_paths else []


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

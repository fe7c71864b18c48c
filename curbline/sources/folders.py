"""File system utilities that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_OPEN_FILES = 32


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any output path already exists, so jobs fail before computing results they cannot write."""
    for path in filter(None, paths):
        if exists(spark, path):
            raise FileExistsError(f"{path} exists already.")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic even on an object store. Fails if the file exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def read_parquet_layout(df: DataFrame, max_files: int) -> list[tuple[int, int]]:
    """Return each Parquet file's byte size and row group count, or an empty list if there are over ``max_files``."""
    spark = df.sparkSession
    file_uris = df._jdf.inputFiles()
    layout = []
    for uri in file_uris if len(file_uris) <= max_files else []:
        fs, path = _resolve_path(spark, unquote(uri))
        with closing(
            spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
                fs.getConf(), path
            )
        ) as reader:
            layout.append(
                (fs.getFileStatus(path).getLen(), reader.getRowGroups().size())
            )
    return layout


def read_first_lines(text_df: DataFrame) -> dict[str, str]:
    """Map each input file of ``text_df`` to its first non-blank line, reading no further. Blank files are omitted."""
    spark = text_df.sparkSession
    jvm = text_df.sparkSession._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_streams = jvm.org.apache.spark.sql.execution.datasources.CodecStreams
    path_cls = jvm.org.apache.hadoop.fs.Path
    buffered_reader = jvm.java.io.BufferedReader
    stream_reader = jvm.java.io.InputStreamReader

    def read_first_line(path: str) -> str | None:
        with closing(
            buffered_reader(
                stream_reader(
                    codec_streams.createInputStream(hadoop_conf, path_cls(path)),
                    "UTF-8",
                )
            )
        ) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next(filter(str.strip, lines), None)

    paths = sorted(map(unquote, text_df.inputFiles()))
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return {
            path: line
            for path, line in zip(paths, pool.map(read_first_line, paths))
            if line
        }


def _resolve_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

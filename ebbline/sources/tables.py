"""I/O helpers for Parquet tables, prediction files and small result tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.sources import files, schemas

_WRITER_MARKERS = ("_SUCCESS", "_temporary")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing `schema` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, inferring one if it has none or `as_stored` is set."""
    schema = None if as_stored else schemas.TABLE_SCHEMAS.get(name)
    return read_parquet(spark, get_table_path(data_dir, name), schema)


def overwrite_output(
    df: DataFrame, path: str, file_format: str = "parquet", **options: bool
) -> None:
    """Write `df` to a new directory, or overwrite previous output of the same format.

    Raise `FileExistsError` if `path` contains anything else, so a typo cannot cause data loss.
    """
    for name in files.list_directory(df.sparkSession, path):
        is_part_file = name.startswith("part-") and f".{file_format}" in name
        if not (is_part_file or name in _WRITER_MARKERS or name.endswith(".crc")):
            raise FileExistsError(
                f"{path} holds {name}, so it is no earlier output to replace."
            )
    df.write.save(path, file_format, "overwrite", **options)


class VersionedParquetStore:
    """Single-writer store of Parquet directories in which newer versions supersede older ones.

    An instance deletes only the directories it created. Versions still in use when a previous run
    ended are left in place and must be cleaned up by the storage owner.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: dict[str, int] = {}

    def write(self, df: DataFrame, path: str, version: int) -> None:
        """Write a version to `path`, or retry an interrupted write."""
        if not files.exists(self._spark, path):
            self._created[path] = version
        overwrite_output(df, path)

    def expire(self, min_version: int) -> None:
        """Delete versions older than `min_version` that this instance created."""
        for path in [
            path for path, version in self._created.items() if version < min_version
        ]:
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            del self._created[path]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    overwrite_output(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write predictions as CSV with the header `id,target`, overwriting previous output."""
    overwrite_output(predictions.select("id", "target"), path, "csv", header=True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    table = pa.table([pa.array(column) for column in columns], names=struct.names)
    return spark.createDataFrame(table, struct)

"""Reader for the raw event log."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from ebbline.operators.selection import require_columns
from ebbline.sources import schemas
from ebbline.sources.tables import read_parquet

REQUIRED_COLUMNS = ("user_id", "ts", "registration")

# Exports store these as numbers, strings or timestamps; the cleaning step handles each type.
_UNCAST_COLUMNS = ("user_id", "ts", "time", "registration")


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw or cleaned Parquet event log with the declared column types.

    Camel-case names such as `userId` are converted to snake case. The file schema is checked
    first, because Spark would otherwise silently fill missing columns with nulls.
    """
    declared_schema = StructType.fromDDL(schemas.EVENT_LOG_SCHEMA)
    fields = {}
    for field in read_parquet(spark, path).schema:
        name = re.sub("(?<=[a-z])(?=[A-Z])", "_", field.name).lower()
        if name not in declared_schema.names:
            continue
        data_type = (
            field.dataType
            if name in _UNCAST_COLUMNS
            else declared_schema[name].dataType
        )
        if isinstance(data_type, TimestampNTZType):
            data_type = TimestampType()
        fields[name] = StructField(field.name, data_type)
    events = read_parquet(spark, path, StructType(list(fields.values()))).toDF(*fields)
    require_columns(events, REQUIRED_COLUMNS, f"The event log at {path}")
    return events

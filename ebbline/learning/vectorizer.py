"""Select an encoder for each column based on its data type and values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from ebbline.functions.columns import as_column
from ebbline.functions.dates import parse_date
from ebbline.learning.encoding import (
    ColumnEncoder,
    ColumnPipeline,
    ColumnPipelineModel,
    ImputerModel,
    OneHotEncoder,
    ColumnRoute,
)
from ebbline.learning.steps import Step
from ebbline.learning.topics import TopicEncoder
from ebbline.operators.dictionary import unpivot_as_text

DATE_PARTS = ("year", "month", "day", "epoch_seconds")
_SECONDS_PER_DAY = 86_400.0


@dataclass(eq=False)
class DatePartsTransformer(ColumnEncoder):
    """Expands dates, or strings in `layout` format, into `DATE_PARTS`.

    Null and invalid dates are filled with `missing`.
    """

    columns: Sequence[str]
    layout: str
    missing: float | None = None

    def output_names(self, column: str) -> list[str] | None:
        return (
            [f"{column}:{part}" for part in DATE_PARTS]
            if column in self.columns
            else None
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def extract_parts(date: Column) -> Column:
            values = (
                F.year(date),
                F.month(date),
                F.day(date),
                F.unix_date(date) * _SECONDS_PER_DAY,
            )
            return F.array(
                *(F.coalesce(value, F.lit(self.missing)) for value in values)
            )

        string_cols = [
            name for name in self.columns if dataset.schema[name].dataType != DateType()
        ]
        parsed_df = dataset.withColumns(
            {name: parse_date(name, self.layout) for name in string_cols}
        )
        return parsed_df.withColumns(
            {name: extract_parts(as_column(name)) for name in self.columns}
        )


@dataclass(eq=False)
class AutoVectorizeModel(ColumnPipelineModel):
    """A fitted column pipeline that also records each column's encoder and cardinality."""

    encoders: dict[str, str]
    n_distinct: dict[str, int]


@dataclass(eq=False)
class AutoVectorize(Step):
    """Encodes each column using the first matching rule.

    Numeric columns pass through ('numeric'). Dates, and strings that are mostly valid dates, are
    split into parts ('date'). Other columns use 'one_hot' below `max_one_hot` distinct values, and
    'topics' otherwise. `missing` is the fill value for null numbers and dates; MLlib requires one.
    """

    columns: Sequence[str]
    missing: float | None = None
    date_layout: str = "MM/dd/yyyy"
    max_one_hot: int = 40
    topics: int = 30

    def _fit(self, dataset: DataFrame) -> AutoVectorizeModel:
        n_distinct, date_like_cols = self._profile(dataset)

        def select_encoder(name: str) -> str:
            data_type = dataset.schema[name].dataType
            if isinstance(data_type, NumericType):
                return "numeric"
            if isinstance(data_type, DateType) or name in date_like_cols:
                return "date"
            return "one_hot" if n_distinct[name] < self.max_one_hot else "topics"

        encoders = {name: select_encoder(name) for name in self.columns}
        numeric_cols, date_cols, one_hot_cols, topic_cols = (
            [name for name in self.columns if encoders[name] == encoder_type]
            for encoder_type in ("numeric", "date", "one_hot", "topics")
        )
        routes = [
            ColumnRoute(
                numeric_cols, [ImputerModel(dict.fromkeys(numeric_cols, self.missing))]
            ),
            ColumnRoute(
                date_cols,
                [DatePartsTransformer(date_cols, self.date_layout, self.missing)],
            ),
            ColumnRoute(one_hot_cols, [OneHotEncoder(one_hot_cols)]),
            ColumnRoute(topic_cols, [TopicEncoder(topic_cols, self.topics)]),
        ]
        model = ColumnPipeline(routes, self.columns).fit(dataset)
        return AutoVectorizeModel(model.columns, model.steps, encoders, n_distinct)

    def _profile(self, dataset: DataFrame) -> tuple[dict[str, int], set[str]]:
        """Return each column's distinct count, and the columns that are mostly valid dates."""
        counts = (
            unpivot_as_text(dataset, self.columns)
            .groupBy("column_name", "value")
            .count()
        )
        n_dates = F.when(
            parse_date("value", self.date_layout).isNotNull(), F.col("count")
        )
        profile = counts.groupBy("column_name").agg(
            F.count("*"), 2 * F.sum(n_dates) > F.sum("count")
        )
        rows = profile.collect()
        n_distinct = dict.fromkeys(self.columns, 0) | {
            name: count for name, count, _ in rows
        }
        return n_distinct, {name for name, _, is_date_like in rows if is_date_like}

"""Column encoders that are fitted on training data and can then transform any dataset.

Each encoder replaces its columns in place. `ColumnPipeline` then assembles them into `features`.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ebbline.functions.columns import as_column, quoted
from ebbline.functions.numeric import finite_or_null
from ebbline.functions.vectors import entries
from ebbline.learning.steps import FittedStep, Step
from ebbline.operators.dictionary import (
    CategoryDictionary,
    fit_dictionary,
    dictionary_encode,
)
from ebbline.operators.missing import nan_to_null
from ebbline.operators.quantiles import group_stats
from ebbline.operators.reshape import wide_to_long
from ebbline.operators.selection import rewrite_columns
from ebbline.session import map_concurrently

MAX_FEATURE_NAMES = 100_000
MAX_CONSTANT_VECTORS = 256
# Minimum value count at which a column is clipped to its central range to compute the median.
MANY_VALUES = 10_000
# The clipping bounds are estimated by sampling each sorted batch at this stride.
_SAMPLE_STRIDE = 32


class ColumnEncoder(FittedStep):
    """Base class for fitted steps that transform columns in place."""

    def output_names(self, column: str) -> list[str] | None:
        """Return the output feature names if this step expands `column`, otherwise None."""
        return None

    def output_width(self, column: str) -> int | None:
        """Return the number of output features if this step expands `column`, otherwise None."""
        names = self.output_names(column)
        return None if names is None else len(names)


@dataclass(eq=False)
class Float32Rounder(ColumnEncoder):
    """Rounds numeric columns to single precision.

    The low-order digits of a distributed sum depend on summation order. Rounding them off keeps
    model inputs, and therefore tree splits, reproducible across runs.
    """

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rounded = {name: f"double(float({quoted(name)}))" for name in self.columns}
        return rewrite_columns(dataset, rounded)


@dataclass(eq=False)
class ImputerModel(ColumnEncoder):
    """Replaces null and NaN with each column's fill value from `fills`, if it has one."""

    fills: dict[str, Any]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        double_exprs = {
            name: f"coalesce(nanvl(double({quoted(name)}), NULL), double('{fill!r}'))"
            for name, fill in self.fills.items()
            if isinstance(fill, float)
        }
        other_exprs = {
            name: F.coalesce(as_column(name), F.lit(fill))
            for name, fill in self.fills.items()
            if name not in double_exprs
        }
        return nan_to_null(
            rewrite_columns(dataset, double_exprs), list(other_exprs)
        ).withColumns(other_exprs)


@dataclass(eq=False)
class Imputer(Step):
    """Fits fill values: the exact median, the mode (smallest on ties) or the constant `fill`."""

    columns: Sequence[str]
    strategy: Literal["median", "most_frequent", "constant"] = "median"
    fill: Any = "missing"

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        if self.strategy == "constant":
            return ImputerModel(dict.fromkeys(self.columns, self.fill))
        if self.strategy == "median":
            values_df = _count_column_values(
                _clip_around_median(dataset, self.columns), self.columns
            )
            fills_df = group_stats(
                values_df, "value", ["column_name"], {"fill": 0.5}, "weight"
            )
        else:
            values_df = wide_to_long(dataset, [], self.columns).dropna()
            counts_df = values_df.groupBy("column_name", "value").count()
            fills_df = counts_df.groupBy("column_name").agg(
                F.expr("min(struct(-count, value)).value AS fill")
            )
        fill_values = dict(fills_df.select("column_name", "fill").collect())
        return ImputerModel({name: fill_values.get(name) for name in self.columns})


@dataclass(eq=False)
class StandardizerModel(ColumnEncoder):
    """Subtracts `means` and divides by `scales`. Columns with a scale of 0 are set to 0."""

    means: dict[str, float]
    scales: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = {
            name: (
                f"({quoted(name)} - {self.means[name]!r}D) / {scale!r}D"
                if scale
                else "0D"
            )
            for name, scale in self.scales.items()
        }
        return rewrite_columns(dataset, scaled)


@dataclass(eq=False)
class Standardizer(Step):
    """Fits the mean and population standard deviation (MLlib's scaler uses the sample one)."""

    columns: Sequence[str]
    with_std: bool = True

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        scale_sql = "stddev_pop(value)" if self.with_std else "1D"
        # Exploding an array and grouping by position is much cheaper than unpivoting by name.
        exploded = entries(F.array(*map(as_column, self.columns)), "position", "value")
        moments = (
            dataset.select(exploded)
            .filter(finite_or_null("value").isNotNull())
            .groupBy("position")
            .agg(
                F.avg("value"), F.expr(f"IF(min(value) < max(value), {scale_sql}, 0D)")
            )
            .collect()
        )
        defaults = dict.fromkeys(self.columns, 0.0)
        return StandardizerModel(
            means=defaults | {self.columns[i]: mean for i, mean, _ in moments},
            scales=defaults | {self.columns[i]: scale for i, _, scale in moments},
        )


@dataclass(eq=False)
class OrdinalEncoderModel(ColumnEncoder):
    """Encodes values as their `CategoryDictionary` codes; null and unseen values become -1."""

    entries: DataFrame
    sizes: dict[str, int]
    n_bytes: dict[str, int]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dictionary_encode(
            dataset, CategoryDictionary(self.entries, self.sizes, self.n_bytes)
        )


@dataclass(eq=False)
class OrdinalEncoder(Step):
    """Fits each column's categories as strings in code point order, without collecting them."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        return OrdinalEncoderModel(*fit_dictionary(dataset, self.columns))


@dataclass(eq=False)
class OneHotEncoderModel(OrdinalEncoderModel):
    """Encodes values as sparse one-hot vectors; null and unseen values become zero vectors."""

    def output_width(self, column: str) -> int | None:
        return self.sizes.get(column)

    def output_names(self, column: str) -> list[str] | None:
        """Return feature names for reporting. Use `positions` for high-cardinality columns."""
        return self._names[column] if column in self.sizes else None

    def positions(self, first: int = 0) -> DataFrame:
        """Return the vector `position` of each `column_name` and `value`, offset by `first`."""
        offsets = F.map_from_arrays(F.lit(list(self.sizes)), F.lit(self._starts(first)))
        position = offsets[F.col("column_name")] + F.col("code")
        return self.entries.select("column_name", "value", position.alias("position"))

    def with_hot_positions(self, dataset: DataFrame, first: int = 0) -> DataFrame:
        """Replace the input columns with `hot_positions`, the nonzero indices offset by `first`."""
        code_offsets = zip(map(quoted, self.sizes), self._starts(first))
        positions_sql = ", ".join(
            f"IF({code} < 0, -1, {code} + {offset})" for code, offset in code_offsets
        )
        encoded_df = super()._transform(dataset)
        hot_positions = F.expr(f"array_remove(array({positions_sql}), -1)")
        return encoded_df.withColumn("hot_positions", hot_positions).drop(*self.sizes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = {
            name: _one_hot_vector(as_column(name), size)
            for name, size in self.sizes.items()
        }
        return super()._transform(dataset).withColumns(vectors)

    def _starts(self, first: int) -> list[int]:
        return list(itertools.accumulate(self.sizes.values(), initial=first))[:-1]

    @cached_property
    def _names(self) -> dict[str, list[str]]:
        if sum(self.sizes.values()) > MAX_FEATURE_NAMES:
            raise ValueError(
                "There are too many categories to list; use the table `positions()`."
            )
        names = {column: [] for column in self.sizes}
        for column, value, _ in sorted(
            self.entries.collect(), key=lambda entry: entry.code
        ):
            names[column].append(f"{column}={value}")
        return names


@dataclass(eq=False)
class OneHotEncoder(Step):
    """Fits the same categories as `OrdinalEncoder`, without dropping a reference category."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        return OneHotEncoderModel(*fit_dictionary(dataset, self.columns))


@dataclass(frozen=True)
class ColumnRoute:
    """A group of columns and the encoding steps applied to them in order."""

    columns: Sequence[str]
    steps: Sequence[Step | ColumnEncoder] = ()


@dataclass(eq=False)
class ColumnPipelineModel(FittedStep):
    """Encodes the input `columns` and replaces them with a single `features` vector."""

    columns: list[str]
    steps: list[ColumnEncoder]

    def slots(self) -> list[tuple[str, str]]:
        """Return the feature name and source column for each vector position."""
        return [
            (name, column)
            for column in self.columns
            for name in self.output_names(column)
        ]

    def output_names(self, column: str) -> list[str]:
        """Return the output feature names for an input column."""
        step_outputs = (step.output_names(column) for step in reversed(self.steps))
        return next((names for names in step_outputs if names is not None), [column])

    def output_width(self, column: str) -> int:
        """Return the number of output features for an input column."""
        widths = (step.output_width(column) for step in reversed(self.steps))
        return next((width for width in widths if width is not None), 1)

    def encode_columns(self, dataset: DataFrame) -> DataFrame:
        """Encode each input column in place as a number, array or vector."""
        for step in self.steps:
            dataset = step.transform(dataset)
        return dataset

    def to_array(self, dataset: DataFrame) -> DataFrame:
        """Like `transform`, but return `features` as an array, which may contain nulls."""
        encoded_df = self.encode_columns(dataset)
        features = _concat_feature_arrays(encoded_df, self.columns)
        return encoded_df.withColumn("features", features).drop(*self.columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Assemble each row's features into a sparse or dense vector, whichever is smaller."""
        encoded_df = self.encode_columns(dataset)
        parts = []
        for is_vector, group in itertools.groupby(
            self.columns, partial(_is_vector_column, encoded_df)
        ):
            names = list(group)
            if is_vector:
                parts += [self._sized(as_column(name), [name]) for name in names]
            else:
                parts.append(
                    self._sized(
                        array_to_vector(_concat_feature_arrays(encoded_df, names)),
                        names,
                    )
                )
        inputs = {f"_part_{i}": part for i, part in enumerate(parts)}
        assembler = VectorAssembler(inputCols=list(inputs), outputCol="_joined")
        assembled_df = assembler.transform(
            encoded_df.withColumns(inputs).drop(*self.columns)
        )
        features = self._sized(F.col("_joined"), self.columns)
        return assembled_df.withColumn("features", features).drop("_joined", *inputs)

    def _sized(self, vector: Column, columns: Sequence[str]) -> Column:
        """Attach size-only ML metadata to the vector so trees treat its features as continuous."""
        size = sum(map(self.output_width, columns))
        return vector.alias("vector", metadata={"ml_attr": {"num_attrs": size}})


@dataclass(eq=False)
class ColumnPipeline(Step):
    """Fits all routes concurrently. Features follow `order`, which defaults to route order."""

    routes: Sequence[ColumnRoute]
    order: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> ColumnPipelineModel:
        routes = [route for route in self.routes if route.columns]
        pipelines = [Pipeline(stages=list(route.steps)) for route in routes]
        models = map_concurrently(
            dataset.sparkSession, lambda pipeline: pipeline.fit(dataset), pipelines
        )
        columns = self.order or [name for route in routes for name in route.columns]
        return ColumnPipelineModel(
            list(columns), [step for model in models for step in model.stages]
        )


def numeric_route(columns: Sequence[str]) -> ColumnRoute:
    """Build the default route for numeric columns: median imputation, then standardization."""
    return ColumnRoute(columns, [Imputer(columns), Standardizer(columns)])


def _clip_around_median(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip large columns to their 49th-51st percentiles, leaving fewer distinct values to rank.

    The bounds are estimated from a strided sample of each sorted batch, with a rank error of at
    most half a stride per batch. A column is clipped only if the total rank error is at most
    0.5%, so its exact median is preserved.
    """

    def sample_sorted_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.sort(values)[_SAMPLE_STRIDE // 2 :: _SAMPLE_STRIDE], np.array(
            [len(values)]
        )

    summaries_df = _batch_summaries(dataset, columns, sample_sorted_values)
    samples_df = summaries_df.selectExpr(
        "column_name", "inline(arrays_zip(value, weight))"
    )
    bounds_df = samples_df.groupBy("column_name").agg(
        F.expr(
            f"sum(weight) >= greatest({MANY_VALUES}, {100 * _SAMPLE_STRIDE} * count(weight))"
        ),
        F.expr("percentile_approx(value, array(.49, .51), 1000)"),
    )
    clip_exprs = {}
    for name, is_reliable, bounds in bounds_df.collect():
        if is_reliable:
            x = f"nanvl(double({quoted(name)}), NULL)"
            low, high = (f"double('{bound!r}')" for bound in bounds)
            clip_exprs[name] = f"IF({x} < {low}, {low}, IF({x} > {high}, {high}, {x}))"
    return rewrite_columns(dataset, clip_exprs)


def _count_column_values(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null `value` per `column_name`, with its row count as `weight`."""
    values_df = dataset.select(
        entries(_to_double_array(columns), "position", "value")
    ).dropna()
    counts_df = values_df.groupBy("position", "value").agg(F.count("*").alias("weight"))
    return counts_df.withColumn("column_name", F.get(F.lit(list(columns)), "position"))


def _batch_summaries(
    dataset: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Summarize each Arrow batch as `value` and `weight` arrays per `column_name`."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            non_missing = zip(columns, (values[~np.isnan(values)] for values in arrays))
            if rows := [
                (name, *summarize(values))
                for name, values in non_missing
                if len(values)
            ]:
                yield pa.record_batch(
                    dict(zip(["column_name", "value", "weight"], zip(*rows)))
                )

    cast_exprs = (f"double({quoted(name)}) AS _{i}" for i, name in enumerate(columns))
    schema = "column_name string, value array<double>, weight array<bigint>"
    return dataset.selectExpr(*cast_exprs).mapInArrow(summarize_batches, schema)


def _one_hot_vector(code: Column, size: int) -> Column:
    """Build a sparse vector with a 1 at index `code`, or all zeros if `code` is negative.

    Vectors are parsed from JSON because MLlib's encoder stores a name for every position in the
    schema. For small sizes, they are parsed once into a constant array that each row indexes.
    """
    if not size:
        return F.array_repeat(F.lit(0.0), 0)
    json_template = f'{{"type": 0, "size": {size}, "indices": [%s], "values": [%s]}}'
    zero_json = json_template % ("", "")

    def parse_vectors(vectors_json: Column) -> Column:
        text = F.concat(F.lit('{"hot": ['), vectors_json, F.lit("]}"))
        return F.from_json(text, StructType().add("hot", ArrayType(VectorUDT())))["hot"]

    if size <= MAX_CONSTANT_VECTORS:
        vectors = [
            zero_json,
            *(json_template % (position, 1) for position in range(size)),
        ]
        return F.get(parse_vectors(F.lit(", ".join(vectors))), code + 1)
    prefix, suffix = map(F.lit, (json_template % ("|", 1)).split("|"))
    row_json = F.when(
        code >= 0, F.concat(prefix, code.cast("string"), suffix)
    ).otherwise(zero_json)
    return F.get(parse_vectors(row_json), 0)


def _is_vector_column(dataset: DataFrame, column: str) -> bool:
    return isinstance(dataset.schema[column].dataType, VectorUDT)


def _to_double_array(columns: Iterable[str]) -> Column:
    return F.array(*(F.expr(f"double({quoted(name)})") for name in columns))


def _concat_feature_arrays(dataset: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate columns into one array, grouping adjacent scalars to avoid an array per value."""

    def is_scalar(name: str) -> bool:
        return not isinstance(dataset.schema[name].dataType, ArrayType | VectorUDT)

    def as_array(name: str) -> Column:
        return (
            vector_to_array(as_column(name))
            if _is_vector_column(dataset, name)
            else as_column(name)
        )

    parts = []
    for is_scalar_group, names in itertools.groupby(columns, is_scalar):
        if is_scalar_group:
            parts.append(_to_double_array(names))
        else:
            parts += map(as_array, names)
    return F.concat(*parts)

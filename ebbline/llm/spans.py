"""Group spans by document and join them back to their source documents."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.corpus import get_unused_column_name
from ebbline.llm.tasks import ColumnDict, with_text_results


def collect_spans(spans: DataFrame, *fields: str) -> DataFrame:
    """Aggregate `start`, `end` and `fields` into one unordered `spans` array per `doc_id`.

    The number of spans per byte is bounded, so the document length bounds the array size.
    """
    span = F.struct("start", "end", *fields)
    return spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def with_span_results(
    docs: DataFrame,
    spans: DataFrame,
    kernel: Callable[[pa.RecordBatch], ColumnDict],
    schema: str,
) -> DataFrame:
    """Run `with_text_results`, also passing the kernel each document's `spans` (null if none)."""
    key_col = get_unused_column_name(docs, "span_doc_id")
    spans_col = get_unused_column_name(docs, "spans")
    joined = docs.join(
        collect_spans(spans).toDF(key_col, spans_col),
        F.col("doc_id") == F.col(key_col),
        "left",
    )
    return with_text_results(
        joined, kernel, schema, F.col(spans_col).alias("spans")
    ).drop(key_col, spans_col)

"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.sources.tables import create_small_df
from tests.support import get_sample_data_dir

Document = tuple[int | None, str | None]

# Every name that an operator uses for an output or intermediate column.
CONFLICTING_COLUMN_NAMES = (
    "anchor bucket bytes cell component_id content count counts decoded dropped_id end ids KEPT"
    " kept_text key label lane length members n_bytes n_removed n_tokens n_words offset piece place"
    " predicted removed_spans repeated_key result row score sequence_id shard slot span_doc_id"
    " spans start toxic"
).split()


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    return create_small_df(spark, documents, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that exercise name collisions, including an all-null `lang` column."""
    extra_columns = {
        name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return df.withColumns(extra_columns | {"lang": F.lit(None).cast("string")})


def make_random_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents(long_text_words: int = 30_000) -> list[Document]:
    """Return null, empty, blank and very long documents, a null id, and duplicate rows and ids."""
    long_text = make_random_text(-1, long_text_words)
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\x0b\x0c "),
        (-4, "Ünï 字字 😀 \x00    \x1c\x85 É"),
        (-3, long_text),
        (2**62, f"{long_text[: len(long_text) // 2]} and a different end"),
        (None, long_text[:2_000]),
        (-2, make_random_text(-20, 120)),
        (-2, make_random_text(-20, 120)),
        (-1, None),
        (-1, "a version"),
        (-1, "the greater version"),
    ]


def get_texts_by_id(documents: Iterable[Document]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in documents if doc_id is not None)
    )


def load_sample_documents(dataset_name: str = "sf0.001") -> list[Document]:
    columns = pq.read_table(
        f"{get_sample_data_dir(dataset_name)}/documents.parquet"
    ).to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))

"""Test quoted CSV reads and writes using synthetic files, some deliberately malformed."""

import csv
import gzip
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbline.sources import quoted_csv
from ebbline.sources.quoted_csv import read_quoted_csv, write_quoted_csv
from ebbline.sources.tables import create_small_df
from ebbline.sources.text_files import read_delimited
from tests.support import collect_sorted_rows, session_setting


def make_edge_case_rows():
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "é😀",
        "\0",
        "#",
        "7,a,b\n",
    ]

    def make_random_field():
        return "".join(rng.choices(tokens, k=rng.randrange(7))) or None

    rows = [(str(key), make_random_field(), make_random_field()) for key in range(600)]
    return sorted([*rows, ("x", "line\n" * 900, "z")])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parallel_read_handles_records_across_split_boundaries(
    spark, tmp_path, quoting
):
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=quoting).writerows(
            [["", "a\nb", "c"], *make_edge_case_rows()]
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "701"):
        df = read_quoted_csv(spark, str(tmp_path))
        assert df.columns == ["_c0", "a\nb", "c"]
        actual_rows = collect_sorted_rows(df.select("*", F.spark_partition_id()))
    assert [row[:3] for row in actual_rows] == make_edge_case_rows()
    assert len({row[3] for row in actual_rows}) > 10


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_round_trip_preserves_rows(spark, tmp_path, rows):
    df = create_small_df(
        spark, rows, "id string, `odd.name` string, c string"
    ).repartition(3)
    write_quoted_csv(df, str(tmp_path / "files"), sep=";")
    assert (
        collect_sorted_rows(read_quoted_csv(spark, str(tmp_path / "files"), sep=";"))
        == rows
    )


def test_reads_gzip_and_skips_unquoted_blank_lines(spark, tmp_path):
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b'a,b\n\n1,"x\n\ny"\n\r\n2,'))
    assert collect_sorted_rows(read_quoted_csv(spark, str(tmp_path))) == [
        ("1", "x\n\ny"),
        ("2", None),
    ]


@pytest.mark.parametrize(
    "content",
    [
        "a,b\n1",
        "a,b\n1,2,3",
        'a,b\n1,"open\n2,3',
        'a,b\n1,x"y"',
        "a,c\n1,2",
        "a,b\nx,2",
    ],
)
def test_read_raises_on_malformed_record(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n" + "1,2\n" * 9)
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(PySparkException, match="Malformed"):
        read_delimited(
            spark, str(tmp_path), "a int", multi_line=True, strict_types=True
        ).collect()


def test_unclosed_quote_raises_at_record_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quoted_csv, "MAX_RECORD_BYTES", 100)
    (tmp_path / "one.csv").write_text('a\n"' + "more\n" * 100)
    with pytest.raises(PySparkException, match="quote is not closed"):
        read_quoted_csv(spark, str(tmp_path)).collect()

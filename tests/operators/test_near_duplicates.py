import random

import duckdb
import pyarrow as pa
import pytest

from ebbline.operators import text_blocks
from ebbline.operators.near_duplicates import find_near_duplicates
from ebbline.operators.text_prefixes import build_prefix_index
from ebbline.plans.staff_sql import TITLE_NEAR_DUPLICATES
from tests.support import assert_same_rows


def make_misspelt_titles():
    """Generate synthetic titles with deliberate typos, many sharing a long prefix."""
    rng = random.Random(3)

    def make_word(length):
        return "".join(rng.choices("abcdefgh", k=length))

    def misspell(text, n_edits):
        for _ in range(n_edits):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(["", make_word(1), make_word(1) + text[position]])
                + text[position + 1 :]
            )
        return text

    originals = [
        make_word(length) for length in (8, 9, 10, 11, 18, 19, 20, 29, 33, 64, 300)
    ] + ["a" * 21]
    return [
        *(misspell(text, rng.randrange(4)) for text in originals for _ in range(12)),
        *(misspell(originals[-2], 35) for _ in range(4)),
        *(f"Deputy chief of {make_word(4)}" for _ in range(250)),
        *("", "?!", None, "Café Manager II", "CAFE  manager, II"),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_pairs_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(text_blocks, "CHEAP_COMPARISONS", 0)
        monkeypatch.setattr(text_blocks, "COMPARISONS_PER_ROW", 8)
    staff = pa.table({"employee_position_title": make_misspelt_titles()})
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("staff", staff).sql(TITLE_NEAR_DUPLICATES)
        )
    result_df = find_near_duplicates(
        spark.createDataFrame(staff), "employee_position_title"
    )
    assert_same_rows(result_df.toDF(*expected.column_names), expected)


def make_long_titles(count):
    """Yield synthetic titles combining 12 roles from a small vocabulary, each with a misspelt copy."""
    rng = random.Random(count)
    vocabulary = [
        "senior junior principal deputy trainee acting".split(),
        [
            f"{a} {b}"
            for a in "map seed clock ferry wind".split()
            for b in "room yard mill".split()
        ],
        "keeper planner analyst helper mechanic warden surveyor clerk".split(),
    ]
    for _ in range(count // 2):
        title = " and ".join(" ".join(map(rng.choice, vocabulary)) for _ in range(12))
        chars = list(title)
        edit_templates = rng.choice([["", "x", "xy"], [""], ["{}x"]])
        for position in rng.sample(
            range(len(title)), len(title) // rng.choice([10, 10, 30])
        ):
            chars[position] = rng.choice(edit_templates).format(chars[position])
        yield from (title, "".join(chars))


@pytest.mark.parametrize("cutoff", [0.9, 0.6])
def test_long_titles_with_shared_phrases_match_brute_force(spark, as_if_large, cutoff):
    titles = pa.table(
        {"title": [*make_long_titles(60), "a" * 500, "a" * 450, "ab" * 60, "ba" * 60]}
    )
    reference_sql = f"""
        WITH texts AS (SELECT DISTINCT trim(regexp_replace(title, ' +', ' ', 'g')) AS t FROM titles)
        SELECT x.t AS a, y.t AS b FROM texts AS x JOIN texts AS y ON x.t < y.t
        WHERE levenshtein(x.t, y.t) <= (1 - {cutoff}) * greatest(length(x.t), length(y.t))
    """
    with duckdb.connect() as connection:
        expected = pa.table(connection.register("titles", titles).sql(reference_sql))
    result_df = find_near_duplicates(
        spark.createDataFrame(titles), "title", cutoff, picks=100
    )
    assert len(expected) > 15
    assert_same_rows(result_df.select("a", "b"), expected)


def test_candidate_count_scales_linearly_for_long_titles(spark):
    for count in (400, 1_600):
        texts_df = spark.createDataFrame(
            pa.table({"text": list(make_long_titles(count))})
        )
        queries_df = texts_df.selectExpr("text", "int(length(text) DIV 9) AS edits")
        assert (
            count / 2
            < build_prefix_index(queries_df, texts_df).candidates().count()
            < 1.5 * count
        )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="title"):
        find_near_duplicates(spark.range(1), "title")

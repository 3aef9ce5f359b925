"""Test text file readers using synthetic files with deliberately malformed records."""

import bz2
import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError

from ebbline.plans import cars, census, energy, gdp, spending
from ebbline.sources import meters, text_files
from ebbline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_sorted_rows,
    session_setting,
    utc,
)


@pytest.fixture
def write(tmp_path):
    def write_lines(name, *lines):
        content = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            bz2.compress(content) if name.endswith(".bz2") else content
        )
        return str(tmp_path / name)

    return write_lines


def test_read_delimited_handles_comments_whitespace_and_null_markers(spark, write):
    path = write(
        "t.txt",
        "# note",
        " Age Cohort; hours-per-week;TG",
        '"a;""b"; 40;-9999',
        "?;many; 12.5",
        "c;1;2",
    )
    schema = "tg double, age_cohort string, hours_per_week int"
    options = {"sep": ";", "null_markers": ["?", "-9999"], "comment": "#"}
    assert collect_sorted_rows(
        text_files.read_delimited(spark, path, schema, **options)
    ) == [
        (None, 'a;"b', 40),
        (2.0, "c", 1),
        (12.5, None, None),
    ]
    assert text_files.read_delimited(spark, path, limit=2, **options).count() == 2
    with pytest.raises(ValueError, match="colour"):
        text_files.read_delimited(spark, path, "colour string", **options)


@pytest.mark.parametrize(
    ("table", "read"),
    [
        ("census", census.read_census_csv),
        ("care_spending", spending.read_spending_csv),
    ],
)
def test_compressed_csv_round_trip_preserves_rows(spark, tmp_path, table, read):
    original_df = read_table(spark, get_sample_data_dir("sf0.001"), table).dropna()
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    original_df.write.csv(
        str(tmp_path / table), header=True, compression="bzip2", **whitespace_options
    )
    assert_same_rows(read(spark, str(tmp_path / table)), original_df)


def test_lines_are_numbered_in_file_order_across_splits(spark, write):
    lines = [f"line {number}" for number in range(1, 301)]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines_df = text_files.read_lines(spark, write("long.txt", *lines))
    assert collect_sorted_rows(lines_df, "line_id", "line") == list(enumerate(lines, 1))


def test_parses_whitespace_delimited_car_file(spark, write):
    path = write(
        "cars.data",
        ' 18. 8 307 130 3504. 12 70 4\t"big  old" car ',
        "",
        "NA 8 307 130 3504 12 70 1 x",
        "1 2 3",
    )
    assert collect_sorted_rows(cars.parse_cars(text_files.read_lines(spark, path))) == [
        (1, 18, 8, 307, 130, 3504, 12, 70, 4, "big old car", 0, 0, 0)
    ]
    assert collect_sorted_rows(
        text_files.read_whitespace_table(spark, path, ["first", "rest"])
    )[-1] == (
        4,
        "1",
        "2 3",
    )


def test_meter_ingest_writes_valid_readings_and_counts_dropped_lines(
    spark, write, tmp_path
):
    header = "Date;Time;Global_active_power"
    write(
        "meter_7.txt",
        header,
        " 3/4/2007 ; 0:05:00 ; 1.5e0 ;bad",
        "3/4/2007;0:06:00;?",
        "",
        "31/4/2007;0:06:00;1",
    )
    write("meter_8.txt.bz2", header, "01/01/2007;23:59:59;2", "01/01/2007;23:5")
    lines_df = meters.read_power_lines(spark, str(tmp_path / "meter_*"))
    readings_df, dropped_count = energy.write_power_readings(
        lines_df, str(tmp_path / "readings")
    )
    assert dropped_count == 3
    stored_rows = readings_df.orderBy("line_id").drop("line_id").toArrow().to_pylist()
    assert [tuple(row.values()) for row in stored_rows] == [
        (7, utc("2007-04-03 00:05"), 1.5),
        (8, utc("2007-01-01 23:59:59"), 2.0),
    ]


def test_parses_weather_file(spark, write):
    path = write(
        "w.txt",
        "# 1,2,20070101,5",
        "STAID,SOUID,DATE,TG",
        "1,2, 20070102 , -15 # cold",
        "1,2,20070103,-9999,9",
        "1,2,20070104,1.5",
        "1,2,20070105",
        "1,2,20070230,5",
    )
    daily_temperatures = collect_sorted_rows(
        meters.parse_weather_lines(text_files.read_lines(spark, path)),
        "day",
        "temperature_c",
    )
    assert daily_temperatures == [
        (dt.date(2007, 1, day), -1.5 if day == 2 else None) for day in range(2, 6)
    ]


def test_reads_panel_files_with_different_schemas(spark, write):
    paths = [
        write(
            "north.csv", "country,gdpPercap_1952,gdpPercap_2031", '"Isle, Upper",1.5,'
        ),
        write("south.csv", "continent,country,gdpPercap_1952", "South,Cape,2"),
    ]
    unpivoted_df = gdp.unpivot_years(gdp.read_panel_csv(spark, paths))
    assert collect_sorted_rows(
        unpivoted_df, "country", "source_file", "continent", "year", "gdp_per_capita"
    ) == [
        ("Cape", "south.csv", "South", 1952, 2.0),
        ("Cape", "south.csv", "South", 2031, None),
        ("Isle, Upper", "north.csv", None, 1952, 1.5),
        ("Isle, Upper", "north.csv", None, 2031, None),
    ]


def test_quoted_newline_raises_unless_multi_line_or_ragged_is_set(spark, write):
    path = write("t.csv", "a,b,c", '1,"two', 'lines",3')
    assert collect_sorted_rows(
        text_files.read_delimited(spark, path, multi_line=True)
    ) == [("1", "two\nlines", "3")]
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        text_files.read_delimited(spark, path, "a int").collect()
    assert text_files.read_delimited(spark, path, ragged=True).count() == 2

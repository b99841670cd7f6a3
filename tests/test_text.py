"""Tests for reading text files from disk. All input lines, including the corrupt ones, are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from farreach.sources import text
from tests.support.data import settings, write_text_files
from tests.support.rows import collect_sorted_rows

VALID_LINE = "T1,9A ,MUG,+6,2024-02-29 08:26:00,3.4,007,Ölvaria"


def test_transaction_fields_are_parsed_by_position(spark, tmp_path):
    source = write_text_files(
        tmp_path, log=f"{VALID_LINE}\r\nT2,,,-1,2024-02-30 08:26:00,1e2,8"
    )
    assert collect_sorted_rows(text.read_transactions(spark, source)) == [
        (
            "T1",
            "9A ",
            "MUG",
            6,
            datetime(2024, 2, 29, 8, 26),
            Decimal("3.40"),
            7,
            "Ölvaria",
        ),
        ("T2", "", "", -1, None, None, 8, None),
    ]


@pytest.mark.parametrize(
    "line, reason",
    [
        ("  ", "blank"),
        ("T,p,d,1", "too_few_fields"),
        ("T,p,CUP, TALL,1,,,7", "bad_quantity"),
        ("T,p,,-1,,,", "bad_customer"),
    ],
)
def test_malformed_line_fails_read_even_if_filtered_out(spark, tmp_path, line, reason):
    source = write_text_files(tmp_path, log=f"{line}\n{VALID_LINE}\n")
    with pytest.raises(PySparkException, match=reason):
        text.read_transactions(spark, source).filter("quantity > 0").count()
    assert text.read_transactions(spark, source, on_error="drop").count() == 1


def test_read_points_allows_padding_but_rejects_wrong_dimensions_and_invalid_numbers(
    spark, tmp_path
):
    source = write_text_files(
        tmp_path, points="x,y\r\n1, 2\r\n1,2,\r\n1,,2\r\nNaN,1\r\n1,2,3\r\n\r\n-1e1,.5"
    )
    expected = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-10.0, 0.5])]
    assert (
        collect_sorted_rows(text.read_points(spark, source, on_error="drop"))
        == expected
    )
    with pytest.raises(PySparkException, match="bad_number"):
        text.read_points(spark, source).count()


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    numbers_by_file = {"a": range(5), "b": range(5, 400), "c": range(400, 500)}
    source = write_text_files(
        tmp_path,
        **{
            name: "\n".join(map(str, numbers))
            for name, numbers in numbers_by_file.items()
        },
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 200,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines = collect_sorted_rows(text.read_lines(spark, source))
    assert lines == [
        (number, name, str(number))
        for name, numbers in numbers_by_file.items()
        for number in numbers
    ]


def test_point_ids_are_consecutive_even_if_first_line_is_malformed(spark, tmp_path):
    files = {
        name: "7\n" + "".join(f"{offset + i},0\nbad\n" for i in range(90))
        for name, offset in (("a", 0), ("b", 90))
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 200,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        points_df = text.read_points(
            spark, write_text_files(tmp_path, **files), on_error="drop"
        )
    assert collect_sorted_rows(points_df) == [
        (point_id, [point_id, 0]) for point_id in range(180)
    ]


def test_duplicate_file_names_are_disambiguated_by_full_path(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        write_text_files(tmp_path / day, points="1", **{day: "2"})
    file_names = [
        row[1]
        for row in collect_sorted_rows(text.read_lines(spark, f"{tmp_path}/*/source"))
    ]
    full_paths = [
        f"file:{tmp_path}/{day}/source/points" for day in ("monday", "tuesday")
    ]
    assert file_names == ["monday", *full_paths, "tuesday"]


def test_invalid_read_options_raise_value_error(spark, tmp_path):
    source = write_text_files(tmp_path, log=VALID_LINE)
    with pytest.raises(ValueError, match="on_error"):
        text.read_transactions(spark, source, on_error="ignore")
    with pytest.raises(ValueError, match="line_format"):
        text.read_lines(spark, source, "csv")

"""Tests for reading export files. All malformed lines are synthetic."""

import gzip
from itertools import product

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col

from airtally.operators.headers import header_fields
from airtally.plans.quarantine import (
    MALFORMED_LINES,
    REJECTED_RECORDS,
    quarantine_exports,
)
from airtally.schemas import RECORD_FIELDS
from airtally.sources.exports import (
    FILE_ORDER,
    MISSING_TOKENS,
    ExportFormat,
    find_export_lines,
    open_exports,
    read_exports,
    observe_record_counts,
)
from tests.builders import HEADER, make_line, write_export
from tests.comparison import rows_of


def collect_in_file_order(records_df, column):
    return [row[column] for row in records_df.orderBy(*FILE_ORDER).collect()]


def test_fields_are_mapped_by_position_regardless_of_header(spark, tmp_path):
    path = write_export(tmp_path / "a.csv", make_line(), header="\ufeffvalue;year")
    assert rows_of(read_exports(spark, path), *RECORD_FIELDS) == [
        tuple(make_line().split(";"))
    ]


def test_skips_blank_and_extra_field_lines_and_pads_missing_fields(spark, tmp_path):
    lines = [
        make_line(),
        make_line() + ";",
        make_line(value="") + ";x",
        "",
        "  ",
        "2;Short",
    ]
    records_df = read_exports(spark, write_export(tmp_path / "a.csv", *lines))
    assert rows_of(records_df, "section", "value") == [("1", "1"), ("2", None)]
    assert records_df.count() == records_df.select("unit").count() == 2


def test_skips_line_with_huge_field_count_and_keeps_tab_only_lines(
    spark, tmp_path, warehouse
):
    lines = [
        ";" * 30_000,
        "\t",
        make_line(indicator=f'"{";" * 30_000}"'),
        "\t",
        "",
        HEADER,
    ]
    path = write_export(tmp_path / "a.csv", *lines)
    records_df = read_exports(spark, path)
    assert rows_of(records_df, "section") == [("\t",), ("\t",), ("1",), ("c1",)]
    counts_by_reason = quarantine_exports(path, warehouse)
    assert (
        len(lines) - counts_by_reason["blank"] - counts_by_reason["too_many_fields"]
        == records_df.count()
    )


def test_header_is_first_non_blank_line(spark, tmp_path):
    write_export(
        tmp_path / "a.csv",
        "  ",
        'x;"y;""z""";;NA;x',
        make_line(value="1"),
        header="\ufeff",
    )
    write_export(
        tmp_path / "b.csv", make_line(value="2"), make_line(value="3"), header="\t"
    )
    write_export(tmp_path / "c.csv", header="\ufeffNA" + ";x" * 14)
    write_export(tmp_path / "d.csv", header=" ")
    records_df, headers_df = open_exports(spark, str(tmp_path))
    assert collect_in_file_order(records_df, "value") == ["1", "2", "3"]

    fields = [
        (file_name[-5], *rest)
        for file_name, *rest in rows_of(header_fields(headers_df))
    ]
    assert len(fields) == 14 + 14 + 15
    assert fields[:6] == [
        ("a", 1, "x", "section", 1),
        ("a", 2, 'y;"z"', "indicator", 2),
        ("a", 3, "", "unit", 3),
        ("a", 4, "NA", "code", 4),
        ("a", 5, "x", "substance", 1),
        ("a", 6, None, "source_type", None),
    ]
    assert fields[14::14] == [
        ("b", 1, "\t", "section", None),
        ("c", 1, "NA", "section", 4),
        ("c", 15, "x", None, 1),
    ]


def test_preserves_quoted_separators_and_surrounding_whitespace(spark, tmp_path):
    cases = {
        '"a;b"': "a;b",
        '"say ""x"""': 'say "x"',
        " a ": " a ",
        "a\\": "a\\",
        "#1": "#1",
    }
    path = write_export(
        tmp_path / "a.csv", *(make_line(section=field) for field in cases)
    )
    assert collect_in_file_order(read_exports(spark, path), "section") == list(
        cases.values()
    )


@pytest.mark.parametrize("name", ["section", "region", "value"])
def test_short_strings_round_trip_through_csv_quoting(spark, tmp_path, name):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product(';" \\я', repeat=length)
    ]
    quoted_fields = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = [
        make_line(**{name: field}) + suffix
        for field in quoted_fields
        for suffix in ("", ";")
    ]
    records_df = read_exports(spark, write_export(tmp_path / "a.csv", *lines))
    assert collect_in_file_order(records_df, name) == texts


def test_only_exact_missing_value_tokens_become_null(spark, tmp_path):
    non_null_tokens = ["na", " NA", "Null", "-"]
    fields = [*MISSING_TOKENS, '"NA"', '""', *non_null_tokens]
    path = write_export(
        tmp_path / "a.csv", *(make_line(section=field) for field in fields)
    )
    assert (
        collect_in_file_order(read_exports(spark, path), "section")
        == [None] * 21 + non_null_tokens
    )


def test_preserves_file_order_with_input_splits_and_special_file_names(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    file_names = ["a b.csv", "a!.csv", "a+.csv", "b/a.csv", "я.csv"]
    expected = []
    for file_no, file_name in enumerate(file_names, start=1):
        values = [f"{file_name}:{i}" for i in range(file_no * 20)]
        write_export(
            tmp_path / file_name, *(make_line(value=value) for value in values)
        )
        expected += values
    records_df = read_exports(spark, str(tmp_path))
    assert records_df.select("split_start").distinct().count() > 5
    assert collect_in_file_order(records_df, "value") == expected


def test_line_numbers_are_continuous_across_input_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 100)
    for file_name in ("a.csv", "b.csv"):
        write_export(tmp_path / file_name, *map(str, range(2, 300)), header="1")
    matched_df = find_export_lines(spark, str(tmp_path), col("line_text").endswith("1"))
    expected = [(line_no, str(line_no)) for line_no in range(1, 300, 10)]
    assert rows_of(matched_df, "line_no", "line_text") == sorted(expected * 2)


def test_supports_custom_separator_and_field_count(spark, tmp_path):
    lines = [
        make_line(value="1") + ";x;y",
        make_line(value="2"),
        make_line(value="3") + ";x;y;z",
    ]
    path = write_export(tmp_path / "a.csv", *(line.replace(";", "|") for line in lines))
    records_df = read_exports(spark, path, ExportFormat(separator="|", field_count=16))
    assert collect_in_file_order(records_df, "value") == ["1", "2"]


def test_multi_line_option_preserves_quoted_newlines(spark, tmp_path):
    lines = [make_line(indicator='"two\nlines"'), make_line() + ";x", "2;Short"]
    path = write_export(tmp_path / "a.csv", *lines)
    records_df = read_exports(spark, path, ExportFormat(multi_line=True))
    assert collect_in_file_order(records_df, "indicator") == ["two\nlines", "Short"]


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{make_line()}\r\n".encode())
    )
    assert rows_of(read_exports(spark, str(tmp_path)), "value") == [("1",)]


def test_reports_row_and_column_counts_without_second_scan(spark, golden_file):
    observation = Observation()
    observe_record_counts(read_exports(spark, golden_file), observation).collect()
    assert observation.get == {"row_count": 19, "column_count": 14}


def test_quarantine_stores_all_malformed_lines_and_rejected_records(
    golden_file, warehouse
):
    assert quarantine_exports(golden_file, warehouse) == {
        "too_many_fields": 1,
        "too_few_fields": 1,
        "missing_required": 3,
        "sentinel": 1,
        "excluded_substance": 2,
    }
    assert rows_of(warehouse.read(MALFORMED_LINES), "line_no", "field_count") == [
        (17, 15),
        (18, 5),
    ]
    assert warehouse.read(REJECTED_RECORDS).columns == [
        "file_name",
        *RECORD_FIELDS,
        "reason",
    ]

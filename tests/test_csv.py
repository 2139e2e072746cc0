"""Test CSV file and raw line handling. All malformed input here is synthetic."""

from pathlib import Path

import pytest

from creditloom.sources import csv_files
from creditloom.sources.csv_files import read_csv, write_csv
from tests.support import INF, collect_sorted_rows

SCHEMA = "id bigint, text string, x double"

VALID_LINES = {
    "1,plain,1.5": (1, "plain", 1.5),
    '"+2"," a, ""b"" ",-1E3\r': (2, ' a, "b" ', -1000.0),
    '3,"NA",null': (3, None, None),
    '4,"",.5': (4, None, 0.5),
    "5,XNA,5.": (5, "XNA", 5.0),
    "-9223372036854775808, NA,": (-(2**63), " NA", None),
    '6,"' + 'x""' * 20_000 + '",0': (6, 'x"' * 20_000, 0.0),
}

INVALID_LINES = {
    '1,"open,1': ("bad_quote", None),
    '1,in"side,1,too many': ("bad_quote", None),
    '1,"goes"on,1': ("bad_quote", None),
    "1,short": ("field_count", None),
    "1,a,1,": ("field_count", None),
    " ": ("field_count", None),
    "," * 25_000: ("field_count", None),
    "N/A,a,b": ("missing_id", None),
    "1.0,a,b": ("bad_number", "id"),
    "9223372036854775808,a,1": ("bad_number", "id"),
    "١,a,1": ("bad_number", "id"),
    "1,a, 1": ("bad_number", "x"),
    "1,a,1d": ("bad_number", "x"),
    "1,a,Infinity": ("bad_number", "x"),
    '1,a,"84,000.00"': ("bad_number", "x"),
    "1,a,1\r\r": ("bad_number", "x"),
}


@pytest.fixture(params=[2**30, 0], ids=["small files", "large files"])
def any_size(request, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", request.param)


def test_values_round_trip_through_csv(spark, tmp_path, any_size):
    texts = [
        ' a, "b" ',
        "one\ntwo",
        "one\r\ntwo\r",
        "back\\",
        '\\"',
        "#창고",
        "XNA",
        "\t",
        '"',
        None,
    ]
    numbers = [0.1 + 0.2, 1e-300, INF, -INF, None]
    rows = [
        (2**62 + index, text, numbers[index % 5]) for index, text in enumerate(texts)
    ]
    write_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "out"), SCHEMA)) == rows


def test_rerun_overwrites_single_file_output(spark, output):
    for n in (5, 1):
        df = spark.range(n).selectExpr("id", "double(NULL) AS target")
        output.save_csv("out", df, single_file=True)
    files = Path(output.path("out")).glob("*.csv")
    assert [file.read_text() for file in files] == ["ID,TARGET\n0,\n"]


def write_csv_fixture(directory: Path, content: str) -> str:
    (directory / "input.csv").write_bytes(content.encode())
    return str(directory / "input.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_infers_schema_and_parses_null_markers(spark, tmp_path, line_end, any_size):
    path = write_csv_fixture(
        tmp_path, line_end.join(["ID,GAPS,X,TEXT", "1,NA,1,XNA", '2,7,2.5,"n/a"', ""])
    )
    df = read_csv(spark, path)
    assert (
        df.schema.simpleString() == "struct<id:bigint,gaps:double,x:double,text:string>"
    )
    assert collect_sorted_rows(df) == [(1, None, 1, "XNA"), (2, 7, 2.5, None)]


@pytest.mark.parametrize(
    "n_broken", [1, 50], ids=["small neighbour", "large neighbour"]
)
def test_large_file_is_split_when_read_with_multiline_file(
    spark, tmp_path, monkeypatch, n_broken
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 100)
    (tmp_path / "large.csv").write_text(
        "ID,TEXT,X\n" + f'1,"a,{"b" * 1000}",1\n' * 20_000
    )
    (tmp_path / "with breaks.csv").write_text("ID,TEXT,X\n" + '2,"a\nb",1\n' * n_broken)
    df = read_csv(spark, str(tmp_path), SCHEMA)
    counts = collect_sorted_rows(df.groupBy("id", "text").count())
    assert counts == [(1, "a," + "b" * 1000, 20_000), (2, "a\nb", n_broken)]
    assert df.rdd.getNumPartitions() > 2


def test_rejects_header_that_does_not_match_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, write_csv_fixture(tmp_path, "ID,X,TEXT\n"), SCHEMA)


@pytest.mark.parametrize(
    ("line", "complaint"), [("1,a,b", "x is no double: b"), ("1,a", "(?i)malformed")]
)
def test_malformed_row_fails_load_instead_of_becoming_null(
    spark, tmp_path, line, complaint
):
    df = read_csv(spark, write_csv_fixture(tmp_path, f"ID,TEXT,X\n{line}\n"), SCHEMA)
    with pytest.raises(Exception, match=complaint):
        df.collect()

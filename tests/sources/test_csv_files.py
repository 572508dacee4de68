import csv

import pytest

from airside.sources.csv_files import read_csv, write_csv
from tests.builders import make_dataframe
from tests.compare import values

TEXTS = (
    None,
    "",
    " ",
    "Belt ",
    "\tSCH, EXP",
    '"',
    '""',
    'the "Élan", \U0001f6eb',
    "back\\",
    'back\\"slash',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "#1",
    "null",
    "007",
)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, n, 1 / (n + 3), n % 2 == 0, text) for n, text in enumerate(TEXTS)]
    schema = "first string, number bigint, share double, flag boolean, last string"
    df = make_dataframe(spark, [*rows, (None,) * 5], schema)

    write_csv(df, str(tmp_path / "export"))

    assert values(read_csv(spark, str(tmp_path / "export"), schema)) == values(df)


def test_export_overwrites_previous_and_splits_into_files_with_headers(spark, tmp_path):
    export_dir = tmp_path / "export"
    write_csv(spark.range(100, 200), str(export_dir))

    write_csv(spark.range(5, numPartitions=1), str(export_dir), rows_per_file=3)

    file_contents = [
        list(csv.reader(path.read_text().splitlines()))
        for path in export_dir.rglob("*.csv")
    ]
    assert sorted(file_contents) == [
        [["id"], ["0"], ["1"], ["2"]],
        [["id"], ["3"], ["4"]],
    ]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    write_csv(spark.range(2), str(tmp_path))

    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(9).filter("isnull(assert_true(id < 8, 'lost'))"), str(tmp_path)
        )

    assert values(read_csv(spark, str(tmp_path), "id bigint")) == [0, 1]

"""Integration tests that run the file jobs against files on disk."""

import json
from datetime import date
from decimal import Decimal

from firmpulse.plans.files import queries
from tests.building import make_bar, write_tables
from tests.comparing import assert_same_rows


def write_input_files(tmp_path, **files):
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    return str(tmp_path / "in")


def test_company_lists_allow_different_headers_and_log_missing_columns(
    spark, data_dir, tmp_path, caplog
):
    input_dir = write_input_files(
        tmp_path,
        roster='Company_Name;Tier;Company_ID\r\n"A;B";1;007\r\n',
        goals="Company_ID;Company_Name\n008;N/A\n\n009\n",
        sites="Plant;Company_Name\nNorth;Acme\n",
    )
    expected = [
        ("roster.csv", "A;B", "007", True),
        ("goals.csv", "N/A", "008", False),
        ("goals.csv", "", "009", False),
    ]
    assert_same_rows(queries.read_company_lists(spark, data_dir, input_dir), expected)
    assert "sites.csv lacks ['Company_ID']" in caplog.text


def test_quotes_are_served_as_json_lines_preserving_nulls(spark, data_dir, tmp_path):
    input_dir = write_input_files(
        tmp_path, june="Date;Stock_price;Company_Name;Volume\n2022-06-30;12,50;nan;NA\n"
    )
    row = queries.serve_quotes_json(spark, data_dir, str(tmp_path), input_dir).first()
    output_lines = [
        line
        for part in tmp_path.glob("stock_quotes_json/*/*.json")
        for line in part.read_text().splitlines()
    ]

    assert (row.Date, row.Stock_price, row.Stock_Region) == (
        date(2022, 6, 30),
        Decimal("12.5"),
        "",
    )
    assert output_lines == [row.record]
    assert [
        name for name, value in json.loads(row.record).items() if value is None
    ] == ["Company_Name", "Volume"]


def test_empty_snapshot_logs_not_found_and_writes_nothing(
    spark, data_dir, tmp_path, caplog
):
    served_df = queries.serve_news_json(
        spark,
        data_dir,
        f"{tmp_path}/out",
        write_input_files(tmp_path, news="Company_Name\n"),
    )
    assert served_df.isEmpty()
    assert "Not found" in caplog.text
    assert not (tmp_path / "out").exists()


def test_multiline_name_round_trips_through_export_and_serve(spark, tmp_path):
    tracked_symbols = [("1", "Zeta\nWorks", "Zeta", "ZET")]
    data_dir = write_tables(
        tmp_path,
        tracked_symbols=tracked_symbols,
        daily_bars=[make_bar("ZET", 0, "-2.675")],
    )
    for _ in range(2):
        queries.export_full_history_csv(spark, data_dir, f"{tmp_path}/out")
    served_df = queries.serve_quotes_json(
        spark, data_dir, files=f"{tmp_path}/out/full_history"
    )
    assert_same_rows(
        served_df.select("Company_Name", "Stock_price"),
        [("Zeta\nWorks", Decimal("2.68"))],
    )


def test_lake_copy_reports_files_with_special_characters_in_names(spark, tmp_path):
    file_names = ["plain.csv", "export 12:00.csv", "_draft.csv"]
    lines = [
        (name, line_no, "a;b")
        for name in [*file_names, "../out.csv"]
        for line_no in (1, 2)
    ]
    copied_df = queries.lake_copy(spark, write_tables(tmp_path, extract_lines=lines))
    assert_same_rows(
        copied_df,
        [
            (name, is_header, "a,b")
            for name in file_names
            for is_header in (True, False)
        ],
    )

"""End-to-end CLI tests, from manually maintained CSV inputs to published files."""

import gzip
import json
from pathlib import Path

import pytest

from firmpulse import cli
from firmpulse.catalog import get_all_queries
from tests.building import make_article, write_tables


@pytest.fixture(autouse=True)
def workplace(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "companies.csv").write_text(
        "Company_Name;Company_ID\nAcme & Co;007\nN/A;008\n"
    )
    (tmp_path / "aliases.csv").write_text(
        "Company_Name,Alternative_Company_Name_1,Alternative_Company_Name_2\nAcme & Co,Acme,nan\n"
    )
    (tmp_path / "blacklist.csv").write_text("Source_URI\n spam.example\n")


def firmpulse(command: str, base_dir: Path) -> int:
    return cli.main(command.replace("./", f"{base_dir}/").split())


def _make_stub_provider():
    # Canned responses. A closure is pickled by value, so executors don't need to import this module.
    def handle_request(request):
        if request["kind"] == "symbols":
            assert "keywords=Acme%20%26%20Co" in request["url"]
            fields = {
                "1. symbol": "ACM",
                "2. name": "Acme",
                "4. region": "North",
                "8. currency": "EUR",
                "9. matchScore": "1",
            }
            return json.dumps({"bestMatches": [fields]})
        if request["kind"] == "quotes":
            return json.dumps(
                {
                    "Time Series (Daily)": {
                        "2024-01-02": {"5. adjusted close": "-12.5", "6. volume": "3"}
                    }
                }
            )
        return json.dumps(
            {"articles": {"results": [{"title": " or ".join(request["keywords"])}]}}
        )

    return handle_request


provider = _make_stub_provider()


def test_fetch_refresh_and_serve_end_to_end(tmp_path):
    fetch_args = (
        f"--transport {__name__}:provider --responses ./responses --instalments 1"
    )
    refresh_command = "refresh --responses ./responses --store ./store --single-file"
    assert firmpulse("serve quotes --store ./store --output ./json", tmp_path) == 1
    for command in (
        f"fetch symbols --companies ./companies.csv {fetch_args}",
        f"{refresh_command} --datasets symbols --companies ./companies.csv",
        f"fetch quotes --symbols ./store/stock_symbols.csv {fetch_args}",
        f"fetch news --aliases ./aliases.csv --blacklist ./blacklist.csv {fetch_args}",
        f"{refresh_command} --datasets quotes news --symbols ./store/stock_symbols.csv --aliases ./aliases.csv",
        "serve quotes --store ./store --output ./json",
    ):
        assert firmpulse(command, tmp_path) == 0

    assert (
        (tmp_path / "store/stock_quotes.csv")
        .read_text()
        .endswith("\nAcme & Co;007;ACM;2024-01-02;12,50;3;North;EUR\n")
    )
    assert (
        "\nAcme & Co,Acme or Acme & Co,,"
        in (tmp_path / "store/company_news.csv").read_text()
    )
    (record,) = (
        json.loads(line)
        for file in tmp_path.glob("json/*/part-*")
        for line in file.read_text().splitlines()
    )
    assert (record["Company_ID"], record["Date"], record["Stock_price"]) == (
        "007",
        "2024-01-02",
        12.5,
    )


def test_search_uses_aliases_blacklist_and_options_from_cli_args(tmp_path):
    write_tables(
        tmp_path,
        articles=[
            make_article(1, "Acme wins", lang="fra"),
            make_article(2, "Acme spam", lang="fra", source_uri="spam.example"),
        ],
    )
    search_command = "search --data ./ --aliases ./aliases.csv --blacklist ./blacklist.csv --store ./store --as-of 2024-02-05"
    assert firmpulse(f"{search_command} --languages fra", tmp_path) == 0
    assert firmpulse(f"{search_command} --languages fra --days 3", tmp_path) == 1
    published = "".join(
        file.read_text() for file in tmp_path.glob("store/company_news/part-*")
    )
    assert "Acme wins" in published and "Acme spam" not in published


def test_lake_copy_changes_only_the_delimiter(tmp_path):
    (tmp_path / "goals.csv").write_text('Plant;Goal\n"North; East";1,5\n')
    assert firmpulse("lake-copy ./goals.csv ./lake", tmp_path) == 0
    assert {file.name: file.read_text() for file in (tmp_path / "lake").iterdir()} == {
        "goals.csv": 'Plant,Goal\nNorth; East,"1,5"\n'
    }


def test_lake_copy_renames_and_compresses_extract(tmp_path):
    (tmp_path / "goals_2024.csv").write_text("Plant;Goal\nNorth;1\n")
    firmpulse(
        "lake-copy ./goals_2024.csv ./lake --rename goals_2024.csv goals.csv.gz",
        tmp_path,
    )
    assert (
        gzip.decompress((tmp_path / "lake/goals.csv.gz").read_bytes())
        == b"Plant,Goal\nNorth,1\n"
    )


def test_list_prints_all_jobs_and_run_writes_parquet(spark, data_dir, tmp_path, capsys):
    firmpulse("list", tmp_path)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    firmpulse(
        f"run news_requests --data {data_dir} --output ./out --as-of 2024-01-31",
        tmp_path,
    )
    assert (
        spark.read.parquet(capsys.readouterr().out.strip()).first().date_start
        == "2024-01-01"
    )

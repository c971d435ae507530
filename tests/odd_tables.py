"""Small synthetic tables deliberately filled with malformed and edge-case values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from firmpulse.sources.csv_files import NEWS_FILE, QUOTES_FILE
from tests.building import (
    BASE_TIME,
    make_article,
    make_bar,
    match,
    make_symbol_payload,
    make_response,
    make_news_payload,
    make_daily_series_payload,
    write_tables,
)

COMPANY_NAMES = [
    "Acme, Inc.",
    "ACME inc",
    'Börde "Nord"; AG',
    "Zeta\nWorks",
    "精機 Ltd",
    "𝒜lpha & Co",
    "n/a",
    " ",
    "#1 Foods",
]
MISSING_NAMES = [None, "", "N/A"]
SYMBOLS = ["HOT", "NA", "b.x", " PAD", "N/A"]
SOURCES = ["daily.example", "spam.example", "SPAM.example", "", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html>",
    '{"Note": "Try later"}',
    '{"bestMatches": [], "articles": {"results": [',
    '{"bestMatches": [], "Time Series (Daily)": {}, "articles": {"results": []}} and more',
    '{"bestMatches": {}, "Time Series (Daily)": [], "articles": "none"}',
    "{'bestMatches': []}",
]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    choice = rng.choice

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 8)

    def random_responses(keys: list, payload_factory) -> list[dict]:
        return with_duplicates(
            [
                make_response(
                    choice([keys[0], *keys]),
                    (
                        choice(MALFORMED_PAYLOADS)
                        if rng.random() < 0.3
                        else payload_factory()
                    ),
                    fetched_at=datetime(2024, 2, choice([9, 10]), choice([0, 0, 5])),
                    fetch_error=choice(["timeout", *[None] * 9]),
                )
                for _ in range(90)
            ]
        )

    def random_list(factory, max_size: int) -> list:
        return [factory() for _ in range(rng.randint(0, max_size))]

    def random_match() -> object:
        score = choice(
            ["0.9", "0.5", "0.5", "0.2991", "0.2990", "0.1", "NaN", "5e-1", "", None]
        )
        return choice(
            [
                None,
                3,
                *[
                    match(
                        choice([*SYMBOLS, None]),
                        score,
                        choice(["Stock", "", "A,B", None]),
                    )
                ]
                * 20,
            ]
        )

    def random_series_entry() -> tuple:
        return (
            choice(
                [
                    *(f"2024-02-0{day}" for day in range(1, 8)),
                    "2024-02-30",
                    "2024-2-1",
                    "soon",
                ]
            ),
            choice(["12.5", "-2.675", "0", "7", "1e3", " 4", "", "12.5", "3.1", None]),
            choice(
                ["12", "12.0", "12.7", "-3", "5000000000", "", "n/a", "1", "2", None]
            ),
        )

    def random_text() -> str | None:
        fragments = [
            *COMPANY_NAMES,
            "acme",
            "Acmes",
            "BÖRDE",
            "Borde",
            "zeta – works",
            "profit rises",
            "strike ends",
            "a,b;c\r\nd",
        ]
        return choice(
            [None, *[" ".join(random_list(lambda: choice(fragments), 3))] * 8]
        )

    def random_news_result() -> object:
        fields = {
            "title": random_text(),
            "body": random_text(),
            "lang": choice(["eng", "deu", "ENG"]),
            "url": choice(
                [
                    "https://daily.example/a,1",
                    "https://daily.example/b;2",
                    "c",
                    "",
                    None,
                ]
            ),
            "date": choice(
                ["2024-01-10", "2024-01-11", "2024-02-10", "2024-02-11", "today"]
            ),
            "sentiment": choice([0.25, -1, None, "high"]),
            "shares": choice([{"z": 1, "a": 2}, {}, None]),
            "wgt": 7,
            "source": choice(
                [
                    None,
                    {
                        "uri": choice(SOURCES),
                        "title": "Daily",
                        "location": None,
                        "ranking": {},
                    },
                ]
            ),
        }
        return choice([None, {}, *[dict(rng.sample(sorted(fields.items()), 8))] * 10])

    def random_article(index: int) -> dict:
        timestamp = choice(
            [
                None,
                *[
                    BASE_TIME
                    + timedelta(
                        days=choice([-60, -22, -21, -1, 0, 0, 0, 1, 9, 10]),
                        hours=choice([-12, 0, 6]),
                    )
                ]
                * 12,
            ]
        )
        location = choice(
            [None, {"country": {"label": {"eng": choice(["Eskaria", "", None])}}}]
        )
        return make_article(
            index - 20,
            random_text(),
            timestamp,
            body=random_text(),
            published_at=choice([timestamp, timestamp, timestamp, None]),
            ingested_at=(timestamp or BASE_TIME)
            + timedelta(
                hours=choice([-1, 0, 1, 72, 73]), microseconds=choice([0, 0, 1])
            ),
            lang=choice(["eng", "eng", "deu", "ENG", None]),
            data_type=choice(["news", "news", "pr", "blog", None]),
            source_uri=choice(SOURCES),
            url=choice(["", None, f"https://daily.example/{index % 40}"]),
            sentiment=choice(["-1", "-0.5", "-0.499", "0.3", "0.9", None]),
            wgt=choice([0, -5, 3, 3, None]),
            shares=choice(
                [
                    None,
                    "[]",
                    "junk",
                    "{}",
                    '{"b":2,"a":2}',
                    '{"a":"9","b":1.5,"c":4}',
                    '{"a":-3,"b":null}',
                ]
            ),
            categories=choice([None, [], [None], ["labor"], ["deals", "labor"]]),
            original_article_id=choice(
                [None, None, 999, index - 21, rng.randint(-20, 200)]
            ),
            rank_percentile=choice([0, 50, 51, None]),
            source_info=choice(
                [
                    None,
                    {
                        "title": choice(["Daily", None]),
                        "ranking": None,
                        "location": location,
                    },
                ]
            ),
            **{
                flag: choice([True, False, None])
                for flag in ("is_duplicate", "has_duplicate", "has_event")
            },
        )

    def make_line_rows(file_name: str, *lines: str) -> list[tuple]:
        return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)] + [
            (f"no header {file_name}", 2, "a;b")
        ]

    aliases = ["Acme", " acme ", "Börde", "Zeta-Works", "-", " ", *MISSING_NAMES]
    prices = [10, 10, 10.5, -10.5, 9.5, 20, 1000, 0, None]
    volumes = [100, 100, 501, 0, -1, None, 5_000_000_000]
    return write_tables(
        data_dir,
        companies=with_duplicates(
            [
                (
                    choice(["001", "002", f"X{i}", *MISSING_NAMES]),
                    choice(COMPANY_NAMES + MISSING_NAMES),
                )
                for i in range(20)
            ]
        ),
        company_aliases=with_duplicates(
            [
                (name, choice(aliases), choice(aliases))
                for name in COMPANY_NAMES + MISSING_NAMES
            ]
        ),
        source_blacklist=[
            (" spam.example\t",),
            ("spam.example",),
            ("Daily.Example",),
            (" ",),
            (None,),
        ],
        tracked_symbols=with_duplicates(
            [
                (
                    choice(["001", None]),
                    choice(COMPANY_NAMES + MISSING_NAMES),
                    "Stock",
                    symbol,
                    choice(["North", "West", "N/A"]),
                    choice(["EUR", "USD", None]),
                )
                for symbol in [*SYMBOLS, "FLAT", "GONE", None, ""] * 3
            ]
        ),
        symbol_responses=random_responses(
            COMPANY_NAMES[:-1],
            lambda: make_symbol_payload(*random_list(random_match, 5)),
        ),
        quote_responses=random_responses(
            SYMBOLS,
            lambda: make_daily_series_payload(*random_list(random_series_entry, 9)),
        ),
        news_responses=random_responses(
            COMPANY_NAMES[:-1],
            lambda: make_news_payload(*random_list(random_news_result, 5)),
        ),
        articles=with_duplicates([random_article(i) for i in range(240)]),
        daily_bars=with_duplicates(
            [
                make_bar(
                    choice(["HOT", *SYMBOLS]),
                    rng.randint(-110, 12),
                    choice(prices),
                    choice(volumes),
                    choice([0, 1]),
                )
                for _ in range(1500)
            ]
            + [make_bar("FLAT", day_offset, 3.3) for day_offset in range(-80, -5)]
        ),
        extract_lines=[
            *make_line_rows(
                "a b+100%.csv",
                'Company_ID;"x;y";Company_Name',
                "007;;nan",
                "",
                " ",
                '1;"a""b";"c;d";surplus',
                "2",
                r'a\;5" disk;N/A',
            ),
            *make_line_rows("one.csv", "Company_Name", "a,b", ";", "Company_Name"),
            *make_line_rows("bare.csv", "Unit;Plant"),
        ],
        quote_file_lines=[
            *make_line_rows(
                "usual.csv",
                QUOTES_FILE.header,
                '"A;B";007;NA;2022-06-30;12,50;3;nan;',
                "A;1;X;2022-02-30;12.50;1,5",
                "",
            ),
            *make_line_rows(
                "turned.csv",
                "Volume;Stock_price;Company_Name",
                "5000000000;-0,1; padded ;surplus",
                "nan;NA",
            ),
        ],
        news_file_lines=[
            *make_line_rows(
                "usual.csv",
                NEWS_FILE.header,
                'Acme Inc.,"a\rb",None,nan,,,,,,"{""a"":1}"',
                "Zeta Works",
                "nan",
                "Other",
            ),
            *make_line_rows(
                "turned.csv",
                "Title,Company_Name",
                'x,"Börde ""Nord"" AG"',
                "x,N/A",
                "x",
            ),
        ],
    )

"""Builders for small test input tables. Columns omitted from a row default to null."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmpulse.sources.tables import SCHEMAS

BASE_TIME = datetime(2024, 2, 1, 12)

_ids = count(1)


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def append_input_file(data_dir: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    """Append one Parquet file to an input table in ``data_dir``."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        append_input_file(data_dir, name, rows.get(name, []))
    return str(data_dir)


def make_response(key: str, payload: object, **columns: object) -> dict:
    payload_text = payload if isinstance(payload, str | None) else json.dumps(payload)
    return {
        "response_id": next(_ids),
        "request_key": key,
        "fetched_at": BASE_TIME,
        "payload": payload_text,
        **columns,
    }


def match(
    symbol: str | None, score: str | None = "0.9", name: str | None = "Stock"
) -> dict:
    return {
        "1. symbol": symbol,
        "2. name": name,
        "4. region": "North",
        "8. currency": "EUR",
        "9. matchScore": score,
    }


def make_symbol_payload(*entries: object) -> dict:
    return {"bestMatches": list(entries)}


def make_daily_series_payload(*days: tuple[str, str | None, str | None]) -> str:
    """Build a daily series payload as raw JSON text, which allows duplicate date keys."""
    entries = (
        f'"{day}": {json.dumps({"5. adjusted close": price, "6. volume": volume})}'
        for day, price, volume in days
    )
    return '{"Time Series (Daily)": {' + ", ".join(entries) + "}}"


def make_news_payload(*entries: object) -> dict:
    return {"articles": {"results": list(entries)}}


def make_article(
    article_id: int,
    title: str | None,
    at: datetime | None = BASE_TIME,
    **columns: object,
) -> dict:
    defaults = {
        "lang": "eng",
        "data_type": "news",
        "source_uri": "daily.example",
        "ingested_at": at or BASE_TIME,
    }
    if isinstance(columns.get("sentiment"), str):
        columns["sentiment"] = Decimal(columns["sentiment"])
    return {
        "article_id": article_id,
        "title": title,
        "pub_date": at and at.date(),
        "published_at": at,
        **defaults,
        **columns,
    }


def date_at_offset(day_offset: int) -> date:
    return BASE_TIME.date() + timedelta(days=day_offset)


def make_bar(
    symbol: str,
    day_offset: int,
    price: object,
    volume: int | None = 100,
    version: int = 0,
) -> dict:
    return {
        "bar_id": next(_ids),
        "symbol": symbol,
        "trade_date": date_at_offset(day_offset),
        "adj_close": None if price is None else round(Decimal(str(price)), 4),
        "volume": volume,
        "fetched_at": BASE_TIME + timedelta(days=day_offset, minutes=version),
    }

"""Tests for file I/O, snapshots, stored tables and fetching."""

import bz2
import gzip
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, raise_error, rand

from firmpulse.sources.csv_files import COMPANY_LIST, QUOTES_FILE, read_csv
from firmpulse.sources.fetch import ResponseStore, fetch
from firmpulse.sources.filesystem import Location
from firmpulse.sources.line_files import publish_files, read_lines
from firmpulse.sources.scratch import materialize, scratch_block, get_checkpoint_dir
from firmpulse.sources.snapshots import NOT_FOUND, Snapshot, SnapshotNotFound
from firmpulse.sources.stored_tables import AppendTable, UpsertTable, MergeTable
from tests.building import make_df
from tests.comparing import assert_same_rows

LINES_SCHEMA = "file_name string, line_text string"
QUOTES_SCHEMA = """
    Company_Name string, Company_ID string, Stock_Symbol string, Date date,
    Stock_price decimal(24,6), Volume bigint, Stock_Region string, Stock_Currency string"""


def with_write_failure(df):
    """Return a DataFrame that raises an error when it is written."""
    return df.repartition(2).where(raise_error(rand().cast("string")).isNull())


def test_csv_columns_are_read_by_name_as_strings_with_only_nan_as_null(spark, tmp_path):
    file = tmp_path / "companies.csv"
    file.write_bytes(
        '﻿Company_ID;Tier;Company_Name\r\n007;1;"A ""B"";\nC"\r\nnan;2;NA\r\n;3; N/A \r\n#8\r\n'.encode()
    )
    expected = [('A "B";\nC', "007"), ("NA", None), (" N/A ", ""), ("", "#8")]
    assert_same_rows(read_csv(spark, str(file), COMPANY_LIST), expected)


def test_quotes_csv_matches_expected_bytes(spark, tmp_path):
    rows = [
        (
            "Acme, Inc",
            "1",
            "ACM",
            date(2024, 1, 3),
            Decimal("12.346"),
            3 * 10**9,
            "North",
            "EUR",
        ),
        ('#1 "Best"; Co\n', "", " X ", date(2024, 1, 2), None, None, None, "a\\b"),
    ]
    snapshot = Snapshot(spark, f"{tmp_path}/quotes", QUOTES_FILE)
    snapshot.overwrite(make_df(spark, QUOTES_SCHEMA, rows).coalesce(1))
    snapshot.export(f"{tmp_path}/share", "quotes.csv")

    expected = (
        b"Company_Name;Company_ID;Stock_Symbol;Date;Stock_price;Volume;Stock_Region;Stock_Currency\n"
        b"Acme, Inc;1;ACM;2024-01-03;12,35;3000000000;North;EUR\n"
        b'"#1 ""Best""; Co\n";; X ;2024-01-02;;;;a\\b\n'
    )
    assert [
        part.read_bytes() for part in Path(snapshot.current_path()).glob("part-*")
    ] == [expected]
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "share").iterdir()
    } == {"quotes.csv": expected}


def test_snapshot_is_preserved_after_failed_write_or_empty_result(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), COMPANY_LIST)
    old_df, new_df = (
        make_df(spark, "companies", [("1", name)]) for name in ("Old", "New")
    )
    with pytest.raises(SnapshotNotFound):
        snapshot.read()

    snapshot.overwrite(old_df)
    with pytest.raises(PySparkException):
        snapshot.overwrite(with_write_failure(new_df))
    assert snapshot.publish(new_df.limit(0)) == NOT_FOUND
    assert_same_rows(snapshot.read(), [("Old", "1")])

    snapshot.overwrite(new_df)
    assert_same_rows(snapshot.read(), [("New", "1")])


def test_only_first_line_of_split_file_is_header(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(b"a;b\r\n" * 3000 + b'"x\ry";z')
    (tmp_path / "small.csv").write_bytes(b"c\nd\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    assert Counter(
        map(tuple, read_lines(session, str(tmp_path)).drop("line_no").collect())
    ) == {
        ("large.csv", True, "a;b"): 1,
        ("large.csv", False, "a;b"): 2999,
        ("large.csv", False, '"x\ry";z'): 1,
        ("small.csv", True, "c"): 1,
        ("small.csv", False, "d"): 1,
    }


def test_publish_overwrites_matching_files_and_preserves_others(spark, tmp_path):
    lake = tmp_path / "data lake"
    lake.mkdir()
    (lake / "a.csv").write_text("stale")
    (lake / "other.csv").write_text("kept")
    records = make_df(spark, LINES_SCHEMA, [("a.csv", "1")] * 20).repartition(4)
    publish_files(
        make_df(spark, LINES_SCHEMA, [("a.csv", "x"), ("b.csv", "y")]),
        records,
        str(lake),
    )
    published = {file.name: file.read_text() for file in lake.iterdir()}
    assert published == {
        "a.csv": "x\n" + "1\n" * 20,
        "b.csv": "y\n",
        "other.csv": "kept",
    }


def test_file_is_written_in_parallel_without_filesystem_concat_support(
    spark, tmp_path, monkeypatch
):
    part_counts = []
    original_joined_parts = Location.joined_parts

    def spy_joined_parts(location):
        part_counts.append(len(list(Path(location.path).rglob("part-*"))))
        return original_joined_parts(location)

    monkeypatch.setattr(Location, "joined_parts", spy_joined_parts)
    assert not Location(spark, str(tmp_path)).can_concatenate
    decompressors = {
        "a.csv": bytes,
        "a.csv.gz": gzip.decompress,
        "a.csv.bz2": bz2.decompress,
    }
    name = explode(lit(list(decompressors))).alias("file_name")
    records = spark.range(0, 100, 1, 4).select(
        name, col("id").cast("string").alias("line_text")
    )
    publish_files(
        make_df(spark, LINES_SCHEMA, [(name, "id") for name in decompressors]),
        records,
        str(tmp_path),
    )
    assert part_counts == [1 + 4] * 3
    for name, decompress in decompressors.items():
        header, *lines = decompress((tmp_path / name).read_bytes()).splitlines()
        assert (header, sorted(map(int, lines))) == (b"id", list(range(100)))
    assert spark.read.text(str(tmp_path)).count() == 3 * 101


def test_publish_rejects_path_traversal_and_invalid_names_but_writes_valid_files(
    spark, tmp_path, caplog
):
    invalid_names = ["../escape.csv", f"{tmp_path}/escape.csv", "..", "", "x" * 300]
    unusual_names = ["export 12:00.csv", "_hidden.csv", ".profile", "100% [new]#1.csv"]
    lines = make_df(
        spark, LINES_SCHEMA, [(name, "x") for name in invalid_names + unusual_names]
    )
    assert sorted(publish_files(lines, lines, f"{tmp_path}/lake")) == sorted(
        invalid_names
    )
    published = {
        str(file.relative_to(tmp_path)): file.read_text()
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert published == {f"lake/{name}": "x\nx\n" for name in unusual_names}
    assert "'../escape.csv'" in caplog.text


@pytest.mark.parametrize("scheme", ["viewfs", "joining"])
def test_publish_supports_hadoop_only_filesystems(spark, tmp_path, scheme):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.store.link./lake", tmp_path.as_uri())
    lake = "viewfs://store/lake" if scheme == "viewfs" else str(tmp_path)
    concat_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in concat_fs_conf.items() if scheme == "joining" else ():
        hadoop_conf.set(name, value)
    try:
        assert Location(spark, lake).can_concatenate == (scheme == "joining")
        records = make_df(
            spark, LINES_SCHEMA, [("a.csv", "1"), ("b.csv.gz", "2")] * 20
        ).repartition(4)
        publish_files(
            make_df(spark, LINES_SCHEMA, [("a.csv", "x"), ("b.csv.gz", "y")]),
            records,
            lake,
        )
    finally:
        for name in concat_fs_conf:
            hadoop_conf.unset(name)
    assert (tmp_path / "a.csv").read_text() == "x\n" + "1\n" * 20
    assert gzip.decompress((tmp_path / "b.csv.gz").read_bytes()) == b"y\n" + b"2\n" * 20


def test_plain_csv_reader_sees_only_latest_exposed_snapshot(
    spark, tmp_path, monkeypatch
):
    snapshot = Snapshot(spark, f"{tmp_path}/list", COMPANY_LIST)
    for name in ("First", "Second"):
        snapshot.overwrite(make_df(spark, "companies", [("1", name)]), name)
    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "expose", lambda _: None)
        snapshot.overwrite(make_df(spark, "companies", [("1", "Third")]))
    assert_same_rows(
        spark.read.csv(snapshot.path, sep=";", header=True), [("Second", "1")]
    )
    snapshot.expose()
    assert_same_rows(
        spark.read.csv(snapshot.path, sep=";", header=True), [("Third", "1")]
    )
    assert_same_rows(snapshot.read("First"), [("First", "1")])


def test_multiline_records_are_reassembled_across_file_splits(spark, tmp_path):
    records = [
        "a;b",
        *(f'"{n} ""x""{chr(10) * (n % 3)}\r\n{"y" * 40 * n}";"z\n"' for n in range(40)),
        "plain;end",
    ]
    (tmp_path / "good.csv").write_bytes("\r\n".join(records).encode())
    (tmp_path / "open.csv").write_bytes(b'a;b\n5" disk;1\nnext;2\n')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    lines = (
        read_lines(session, str(tmp_path), quoted_breaks=True)
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [line.line_text for line in lines] == [
        *records,
        "a;b",
        '5" disk;1',
        "next;2",
    ]


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    df = spark.range(5)
    df.write.parquet(f"{tmp_path}/_temporary/0/task_202402010000_0001_m_000000")
    table = AppendTable(spark, str(tmp_path), "id bigint", key=["id"])
    table.append(table.without_stored(df))
    assert_same_rows(table.read(), df)


def test_merge_table_auto_compacts_and_preserves_receipts(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeTable(
        spark,
        str(tmp_path),
        "key string, n bigint",
        sum_by_key,
        "receipt int",
        max_pending=2,
    )
    batch_df = make_df(
        spark, "key string, n int, receipt int", [("a", 1, 0), ("a", 2, 1)]
    )
    for i in range(4):
        table.merge(batch_df, f"load-{i}", receipts=batch_df)
    with pytest.raises(PySparkException):
        table.merge(batch_df, "stopped", receipts=with_write_failure(batch_df))

    assert len(list(tmp_path.glob("*-compacted"))) == 1
    assert (
        table.has_load("load-0"),
        table.has_load("stopped"),
        table.receipts().count(),
    ) == (True, False, 8)
    assert_same_rows(table.read(), [("a", 12)])


def test_upsert_table_writes_only_changed_rows(spark, tmp_path):
    schema = "key int, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(
        make_df(spark, schema, [(1, "same"), (2, "old"), (3, "gone"), (9, "outside")]),
        "first",
    )
    table.replace(
        make_df(spark, schema, [(1, "same"), (2, None), (4, "new")]),
        lambda df: df.where("key < 9"),
        "second",
    )

    expected = [(1, "same"), (2, None), (4, "new"), (9, "outside")]
    assert_same_rows(table.read(), expected)
    assert spark.read.parquet(f"{tmp_path}/000002-second/rows").count() == 3
    table.compact()
    table.upsert(make_df(spark, schema, [(3, "back")]), "third")
    assert_same_rows(table.read(), [*expected, (3, "back")])


def test_scratch_block_deletes_files_on_exit(spark):
    with scratch_block(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_resumed_fetch_requests_each_key_once(spark, tmp_path):
    call_log = tmp_path / "calls.txt"

    def transport(request):
        with call_log.open("a") as log:
            log.write(request["request_key"] + "\n")
        if request["request_key"] == "7":
            raise TimeoutError("timeout")
        return f"grüße {request['request_key']}".encode()

    keys = [str(i) for i in range(30)]
    requests = make_df(
        spark, "kind string, request_key string", [("quotes", key) for key in keys]
    )
    store = ResponseStore(spark, f"{tmp_path}/responses")
    store.fetch_missing(
        requests, transport, "monday", concurrency=3, instalments=3, stop_after=1
    )
    assert 0 < store.read().count() < 30

    store.fetch_missing(requests, transport, "monday", concurrency=3, instalments=3)
    assert sorted(call_log.read_text().split()) == sorted(keys)
    expected = [
        ("7", None, "timeout") if key == "7" else (key, f"grüße {key}", None)
        for key in keys
    ]
    assert_same_rows(
        store.read("quotes").select("request_key", "payload", "fetch_error"), expected
    )

    store.fetch_missing(requests, transport, "tuesday", instalments=1)
    assert store.read().select("response_id").distinct().count() == 60


def test_credentials_are_redacted_from_fetch_errors(spark):
    def transport(_request):
        # These are dummy credentials for this test.
        raise OSError(
            'https://user:hush1@host.example/?symbol=A&apikey=hush2 {"apiKey": "hush3"} Bearer hush4'
        )

    error = (
        fetch(
            make_df(spark, "kind string, request_key string", [("quotes", "A")]),
            transport,
            1,
        )
        .first()
        .fetch_error
    )
    assert "hush" not in error
    assert "host.example/?symbol=A" in error


def test_compacting_small_loads_does_not_rewrite_large_existing_load(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), "id bigint", DataFrame.distinct, max_pending=2
    )
    for i, size in enumerate([50_000, 3, 4, 5]):
        table.merge(spark.range(-i, size), f"load-{i}")
    assert table.read().count() == 50_003
    assert spark.read.parquet(f"{tmp_path}/*-compacted/rows/*").count() == 6 + 8


@pytest.mark.parametrize(
    ("complaint", "stored"),
    [
        ("Unexpected token: < at 0", "Unexpected token: < at 0"),
        # These are dummy credentials for this test.
        (
            '?my_token=a&x=1 {"token": "b"} X-Auth-Token: c',
            '?my_token=***&x=1 {"token": "***"} X-Auth-Token: ***',
        ),
    ],
)
def test_redaction_preserves_non_credential_text(spark, complaint, stored):
    def transport(_request):
        raise OSError(complaint)

    requests = make_df(spark, "kind string, request_key string", [("quotes", "A")])
    assert fetch(requests, transport, 1).first().fetch_error == stored


def test_fetch_limits_arrow_batch_size_and_restores_config(
    spark, tmp_path, monkeypatch
):
    requests = make_df(
        spark,
        "kind string, request_key string",
        [("quotes", str(i)) for i in range(450)],
    )
    map_in_pandas = type(requests).mapInPandas
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"

    def map_with_batch_sizes(df, func, schema):
        return map_in_pandas(
            df,
            lambda batches: func(batch.assign(n_held=len(batch)) for batch in batches),
            schema,
        )

    monkeypatch.setattr(type(requests), "mapInPandas", map_with_batch_sizes)
    store = ResponseStore(spark, str(tmp_path / "responses"))
    original_batch_size = spark.conf.get(conf_key)
    store.fetch_missing(
        requests, lambda request: str(request["n_held"]), "monday", instalments=1
    )
    assert Counter(row.payload for row in store.read().collect()) == {
        "200": 400,
        "50": 50,
    }
    assert spark.conf.get(conf_key) == original_batch_size

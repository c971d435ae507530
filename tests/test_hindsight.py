"""Tests for the partitioning of point-in-time signal reconstruction."""

from firmpulse.operators import partitions
from firmpulse.plans.impact import hindsight
from firmpulse.plans.impact.queries import point_in_time_signals
from tests.building import make_article, make_bar, date_at_offset, write_tables
from tests.comparing import assert_same_rows


def test_calendar_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    partition_counts = []
    original_known_prices = hindsight._known_prices

    def spy_known_prices(calendar_df, *args):
        prices_df = original_known_prices(calendar_df, *args)
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (calendar_df, prices_df)
        )
        return prices_df

    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(hindsight, "_known_prices", spy_known_prices)
    symbols = [f"S{i}" for i in range(40)]
    data_dir = write_tables(
        tmp_path,
        company_aliases=[("Acme",)],
        articles=[make_article(1, "Acme", sentiment="0.5")],
        tracked_symbols=[("1", "Acme", "Acme", symbol) for symbol in symbols],
        daily_bars=[make_bar(symbol, n, 1 + n) for symbol in symbols for n in range(5)],
    )
    expected = [
        ("Acme", symbol, date_at_offset(n), date_at_offset(n), 1.0 + n, 1, 0.5)
        for symbol in symbols
        for n in range(5)
    ]
    assert_same_rows(point_in_time_signals(spark, data_dir), expected)
    assert min(partition_counts) >= 20

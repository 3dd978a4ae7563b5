"""Test that sketch estimates are within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from pacemark.plans import sketches
from pacemark.statements import load_statement
from tests.support import connect_duckdb, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset with more distinct keys and values than any sketch can represent exactly."""
    folder = write_tables(tmp_path_factory.mktemp("crowded"), {})
    connect_duckdb(folder).sql(
        """SELECT n AS seq, if(n % 3 = 0, 'hot', floor(pow(2, hash(n) % 30000 / 1000))::TEXT) AS record_key,
                  TIMESTAMP '2024-01-01' + to_seconds(n * 7) AS arrival_ts, NULL::TEXT AS entity_id,
                  arrival_ts - to_milliseconds((hash(-n) % 99999999)::BIGINT - 5000) AS recorded_at, 1 AS steps_count
           FROM range(500000) numbers (n)"""
    ).write_parquet(f"{folder}/step_records.parquet")
    return folder


@pytest.fixture(params=["awkward", "crowded", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, sorted_values, probabilities, tolerance):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(sorted_values) - tolerance
            <= probability
            <= upper_rank / len(sorted_values) + tolerance
        )


def test_active_key_estimates_are_within_tolerance(spark, source):
    exact = connect_duckdb(source).sql(
        """SELECT arrival_ts::DATE, list(record_key) FROM step_records WHERE record_key IS NOT NULL GROUP BY 1"""
    )
    keys_by_day = dict(exact.fetchall())
    rows = sketches.active_keys_approx(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(keys)) for day, keys in keys_by_day.items()
    )
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact_count = len(
                set().union(
                    *(
                        keys
                        for other_day, keys in keys_by_day.items()
                        if 0 <= (day - other_day).days < window_days
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_hot_key_estimates_are_within_tolerance(spark, source):
    exact = connect_duckdb(source).sql(
        """SELECT date_trunc('week', arrival_ts)::DATE AS monday, record_key, count(*),
                  sum(count(*)) OVER (PARTITION BY monday)
           FROM step_records WHERE record_key IS NOT NULL GROUP BY 1, 2"""
    )
    hot_keys = {
        row[:2]: row for row in sketches.hot_keys_approx(spark, source).collect()
    }
    for week, key, record_count, week_total in exact.fetchall():
        row = hot_keys.pop((week, key), None)
        if row is None:
            assert record_count < 0.01 * week_total
        else:
            assert record_count >= 0.008 * week_total and row.week_records == week_total
            assert abs(row.estimated_records - record_count) <= 0.002 * week_total
    assert not hot_keys


def test_upload_delay_quantiles_are_within_tolerance(spark, source):
    exact = connect_duckdb(source).sql(
        """SELECT date_trunc('week', arrival_ts)::DATE, list_sort(list(floor(epoch(arrival_ts - recorded_at))))
           FROM step_records WHERE recorded_at IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    rows = sorted(sketches.upload_delay_quantiles(spark, source).collect())
    for row, (week, delays) in zip(rows, exact.fetchall(), strict=True):
        assert row[:2] == (week, len(delays))
        assert_quantiles(row[2:], delays, (0.5, 0.9, 0.99, 0.999), 0.0005)


def test_daily_steps_quantiles_are_within_tolerance(spark, data_dir, awkward):
    for source in (str(data_dir / "sf0.1"), awkward):
        exact = connect_duckdb(source).sql(
            f"""SELECT date_trunc('month', activity_date)::DATE, isodow(activity_date) > 5, list_sort(list(steps))
                FROM ({load_statement("daily_steps")}) GROUP BY 1, 2 ORDER BY 1, 2"""
        )
        rows = sorted(sketches.daily_steps_quantiles(spark, source).collect())
        for row, (month, is_weekend, totals) in zip(
            rows, exact.fetchall(), strict=True
        ):
            assert row[:3] == (month, is_weekend, len(totals))
            assert_quantiles(row[3:], totals, (0.1, 0.25, 0.5, 0.75, 0.9, 0.99), 0.005)


def test_active_key_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, crowded, tmp_path
):
    duplicated = connect_duckdb(crowded).sql(
        "FROM (FROM step_records UNION ALL FROM step_records) ORDER BY hash(seq)"
    )
    duplicated.write_parquet(f"{tmp_path}/step_records.parquet")
    expected_df, actual_df = (
        sketches.active_keys_approx(spark, str(folder)).drop("records")
        for folder in (crowded, tmp_path)
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())

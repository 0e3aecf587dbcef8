"""Results worked out by hand at the exact edge of each rule. The lines are made up for the test."""

from datetime import date, datetime, timedelta

import pytest

from logtally.catalog import QUERIES
from tests.helpers import collect_sorted, utc
from tests.invented import START, line, make_log_rows, write_tables

DAY, ONE_DAY = date(2020, 12, 19), 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on raw lines or access log rows, plus any other tables."""

    def run_query(name, lines=(), **tables):
        return collect_sorted(
            QUERIES[name](
                spark,
                write_tables(
                    tmp_path, **{"access_log": make_log_rows(lines), **tables}
                ),
            )
        )

    return run_query


def timestamp_at(seconds):
    return START.replace(tzinfo=None) + timedelta(seconds=seconds)


def test_peak_rate_window_excludes_upper_bound(run):
    offsets_by_client = {"apart": [0, 60], "within": [30, 89], "tied": [0, 1, 500, 501]}
    actual = run(
        "client_peak_rates",
        [
            line(client, at=second)
            for client, offsets in offsets_by_client.items()
            for second in offsets
        ],
    )
    assert actual == [
        ("apart", 2, 1, timestamp_at(0)),
        ("tied", 4, 2, timestamp_at(0)),
        ("within", 2, 2, timestamp_at(30)),
    ]


def test_failure_window_covers_previous_600_seconds_and_excludes_login_second(run):
    def make_login_line(client, second, status):
        return line(
            client, at=second, method="POST", path="/account/login", status=status
        )

    fifth_failure_offsets = {"edge": -600, "early": -601, "same-second": 0}
    lines = [make_login_line(client, 0, 302) for client in fifth_failure_offsets]
    for client, second in fifth_failure_offsets.items():
        lines += [
            make_login_line(client, offset, 401)
            for offset in (second, -1, -1, -2, -599)
        ]
    assert run("logins_after_failures", lines) == [(1, "edge", timestamp_at(0), 5)]


@pytest.mark.parametrize(
    "days_later, errors, expected",
    [(28, 6, (0.1, False)), (28, 7, (0.1, True)), (29, 7, (None, False))],
)
def test_error_spike_must_exceed_three_times_28_day_baseline(
    run, days_later, errors, expected
):
    baseline_lines = [line(status=500)] + [line()] * 9
    later_lines = [
        line(at=days_later * ONE_DAY, status=503 if n < errors else 200)
        for n in range(20)
    ]
    assert run("error_spike_days", baseline_lines + later_lines)[1] == (
        DAY + timedelta(days_later),
        20,
        errors,
        *expected,
    )


@pytest.mark.parametrize("busy_slots, p95", [(403, 0), (404, 1)])
def test_95th_percentile_includes_idle_slots(run, busy_slots, p95):
    # February has 8,064 five-minute slots, so p95 is the 7,661st, or the 404th largest.
    february = utc(2021, 2, 1)
    lines = [
        line(at=february + timedelta(seconds=300 * n + 299), size=min(n + 1, 400))
        for n in range(busy_slots)
    ]
    total = 399 * 200 + 400 * (busy_slots - 399)
    first_peak = datetime(2021, 2, 1) + timedelta(minutes=5 * 399)
    assert run("monthly_peak_bandwidth", lines) == [
        (date(2021, 2, 1), total, 400, first_peak, p95)
    ]


def test_cidr_prefix_0_matches_all_addresses_and_host_bits_are_ignored(run):
    cidr_blocks = [
        ("9.9.9.9/0", "all"),
        ("10.1.2.77/24", "lan"),
        ("10.1.2.5/32", "one"),
        ("10.1.3.0/33", "invalid"),
    ]
    clients = [
        "0.0.0.0",
        "255.255.255.255",
        "10.1.3.0",
        "10.1.2.0",
        "10.1.2.255",
        "10.1.2.5",
        "10.01.2.5",
        "::1",
    ]
    actual = run("network_traffic", map(line, clients), address_blocks=cidr_blocks)
    assert actual == [
        (None, 2, 2, 20),
        ("all", 3, 3, 30),
        ("lan", 2, 2, 20),
        ("one", 1, 1, 10),
    ]


def test_watch_date_range_is_inclusive_and_reversed_range_matches_nothing(run):
    first, second, third = (DAY + timedelta(days) for days in range(3))
    periods = [
        (first, third),
        (second, second),
        (third, first),
        (None, first),
        (third, None),
    ]
    watchlist = [(n, "a", *period) for n, period in enumerate(periods)] + [
        (5, "a ", None, None),
        (6, None, None, None),
    ]
    lines = [line("a", at=days * ONE_DAY, size=10**days) for days in range(3)]
    assert run("watched_client_hits", lines, watched_clients=watchlist) == [
        (0, 3, 111, third),
        (1, 1, 10, second),
        (2, 0, 0, None),
        (3, 1, 1, first),
        (4, 1, 100, third),
        (5, 0, 0, None),
        (6, 0, 0, None),
    ]


def test_weekly_profile_includes_all_168_hours(run):
    actual = run(
        "weekly_traffic_profile",
        [line(at=0), line(at=3_599), line(at=3_600), line(at=7 * ONE_DAY)],
    )
    assert [row[:2] for row in actual] == [
        (day, hour) for day in range(1, 8) for hour in range(24)
    ]
    assert [row for row in actual if row[2:] != (0, 0, 0)] == [
        (6, 8, 3, 30, 2),
        (6, 9, 1, 10, 1),
    ]


def test_collection_delays_deduplicate_lines_and_count_invalid_dates_separately(run):
    rows = make_log_rows(
        [line(at=-5), line(at=-7), line(at=-180 * ONE_DAY), line(at=utc(1970, 1, 1))]
    )
    rows += [
        rows[0],
        rows[0],
        (9, "fast", START, line(at=90)),
        (10, "lost", START, line(at=-180 * ONE_DAY - 1)),
    ]
    max_delay = 180 * ONE_DAY
    assert run("collection_delays", access_log=rows) == [
        ("fast", 1, 0, -90, -90, -90, -90, -90, True),
        ("lost", 0, 1, None, None, None, None, None, None),
        ("web-01", 3, 1, 5, 7, max_delay, max_delay, max_delay, False),
    ]

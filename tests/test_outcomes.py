"""Test how request and upload outcomes are stored, returned and upserted."""

import pytest

from candlemill.plans.outcomes import process_requests, outcome_table
from tests.support import bar_rows, make_bars_df, parse_timestamp, random_walk, table

CLOSES = random_walk(40, 1)


@pytest.fixture
def outcomes(spark, tmp_path):
    return outcome_table(spark, str(tmp_path / "outcomes"))


def collect_outcomes(df):
    return sorted(
        df.select("call_id", "status", "reason", "output_key", "n_rows").collect()
    )


def test_retried_request_replaces_only_its_own_outcome(spark, tmp_path, outcomes):
    ts = parse_timestamp("2024-07-01T21:10")
    landing_path = str(tmp_path / "landing")
    rows = [
        (1, "A.SA", ts),
        (1, "A.SA", ts),
        (2, "A.SA", ts),
        (3, "B", ts),
        (4, None, ts),
    ]
    requests_df = table(spark, "extract_requests", rows)
    initial_df = process_requests(
        requests_df,
        make_bars_df(spark, bar_rows("A.SA", CLOSES)),
        landing_path,
        outcomes,
    )
    ok = (200, None, "landing/01-07-2024/raw_A.csv", 40)
    not_found = (404, "no_data", None, 0)
    assert collect_outcomes(initial_df) == [
        (1, *ok),
        (2, *ok),
        (3, *not_found),
        (4, *not_found),
    ]

    bars_df = make_bars_df(spark, bar_rows("B", CLOSES[:3]))
    retry_df = process_requests(
        requests_df.filter("request_id = 3"), bars_df, landing_path, outcomes
    )
    retry_outcome = (3, 200, None, "landing/01-07-2024/raw_B.csv", 3)
    assert collect_outcomes(retry_df) == [retry_outcome]
    assert collect_outcomes(outcomes.read()) == [
        (1, *ok),
        (2, *ok),
        retry_outcome,
        (4, *not_found),
    ]

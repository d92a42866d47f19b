"""Tests for ranking clients by amount."""

import random

from attrhouse.analytics.monthly import unpivot_amounts, get_top_clients
from tests.helpers import make_income_feed, collect_sorted_rows

DATES = ("2023-01-31", "2023-02-28")


def test_top_n_prefilters_candidates_without_changing_ranking(spark):
    rng = random.Random(1)
    rows = [
        (
            seq,
            str(rng.randrange(900)),
            rng.choice(DATES),
            rng.choice([None, *range(-9, 40)]),
            None,
        )
        for seq in range(3000)
    ]
    feeds = [make_income_feed(spark, rows)]
    latest_amounts = {(day, client): amount for _, client, day, amount, _ in rows}
    expected = []
    for date in DATES:
        sort_keys = [
            (-x, client)
            for (day, client), x in latest_amounts.items()
            if day == date and x is not None
        ]
        top_ranked = enumerate(sorted(sort_keys)[:5], 1)
        expected += [
            (date, rank, client, -negated_amount)
            for rank, (negated_amount, client) in top_ranked
        ]
    assert (
        collect_sorted_rows(
            get_top_clients(feeds, 5), "report_dt", "place", "id", "amount"
        )
        == expected
    )
    assert unpivot_amounts(feeds, 5).count() < len(latest_amounts) / 10

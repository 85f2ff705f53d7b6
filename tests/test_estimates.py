"""Check sketches and consensus scores against exact brute-force results."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from recordflow.charts.queries import chart_consensus_scores
from tests.comparing import spec_rows


@pytest.fixture(params=["awkward", "sample"])
def tables(request, awkward, data_root) -> str:
    return awkward if request.param == "awkward" else str(data_root / "sf0.01")


def test_consensus_scores_match_exact_solution(spark, tables):
    _assert_consensus_matches_reference(spark, tables)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_consensus_scores_with_salted_hot_keys(spark, awkward):
    _assert_consensus_matches_reference(spark, awkward)


def _assert_frequent_items_within_bounds(result_df, titles, min_support=0.002) -> None:
    exact_counts = Counter(title for title in titles if title is not None)
    total = exact_counts.total()
    rows = result_df.collect()
    frequent = {
        title for title, count in exact_counts.items() if count >= min_support * total
    }
    assert frequent and frequent <= {row.title for row in rows}
    for row in rows:
        assert row.total == total and exact_counts[row.title] >= min_support / 2 * total
        assert abs(row.estimate - exact_counts[row.title]) <= min_support / 2 * total


def _assert_consensus_matches_reference(spark, tables) -> None:
    chart_entries = sorted(
        (row["page_id"], row["position"], (row["title"], row["year"]))
        for row in spec_rows("ingest_refresh_runs", tables)
    )
    comparisons = [
        (winner, loser)
        for _, chart in groupby(chart_entries, key=lambda row: row[0])
        for (*_, winner), (*_, loser) in pairwise(chart)
        if winner[0] and loser[0] and winner != loser
    ]
    wins, losses = (Counter(side) for side in zip(*comparisons, strict=True))
    film_ids = {film: i for i, film in enumerate(wins + losses)}
    matrix = 2 * np.eye(len(film_ids))
    for comparison in comparisons:
        pair = [film_ids[film] for film in comparison]
        matrix[np.ix_(pair, pair)] += [[1, -1], [-1, 1]]
    exact = np.linalg.solve(
        matrix, [1 + (wins[film] - losses[film]) / 2 for film in film_ids]
    )

    scores = chart_consensus_scores(spark, tables).collect()
    assert len(scores) == len(film_ids)
    for title, year, *actual in scores:
        film = (title, year)
        assert actual == [
            wins[film],
            losses[film],
            pytest.approx(exact[film_ids[film]], abs=1e-4),
        ]

"""Property-based tests for cleaning and bucketing score histories."""

from datetime import timedelta
from itertools import pairwise
from math import inf, isfinite, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import at, create_df, score
from tests.comparing import collect_rows
from threadmood.operators.history import clean, nullify_non_finite_metrics
from threadmood.operators.series import bucketize, bucketize_many
from threadmood.schemas import HISTORY

_TIMES = st.integers(-40, 40).map(
    lambda n: str(at("1970-01-01") + timedelta(minutes=n * 37))
)
_SCORES = st.floats(-2, 2) | st.sampled_from([None, nan, inf])
histories = st.lists(
    st.tuples(_TIMES | st.none(), _SCORES), min_size=30, max_size=60
).map(lambda pairs: [score(seq, *pair) for seq, pair in enumerate(pairs)])


@given(
    histories, st.sampled_from([timedelta(minutes=minutes) for minutes in (7, 60, 300)])
)
def test_bucketize_leaves_no_gaps_and_preserves_totals(spark, rows, width):
    series = bucketize(
        nullify_non_finite_metrics(create_df(spark, HISTORY, rows)), width
    ).orderBy("bucket")
    buckets = collect_rows(series.select("bucket", "flair_mean", "flair_count"))
    dated_scores = [row["flair"] for row in rows if row["timestamp"]]
    values = [value for value in dated_scores if value is not None and isfinite(value)]
    assert all(
        current[0] - previous[0] == width for previous, current in pairwise(buckets)
    )
    assert sum(count for _, _, count in buckets) == len(values)
    assert sum(mean * count for _, mean, count in buckets) == pytest.approx(
        sum(values), abs=1e-9
    )


@given(histories)
def test_clean_is_idempotent_regardless_of_row_order(spark, rows):
    cleaned = collect_rows(clean(create_df(spark, HISTORY, rows)))
    reversed_df = create_df(
        spark, HISTORY, [dict(zip(HISTORY.names, row)) for row in reversed(cleaned)]
    )
    assert collect_rows(clean(reversed_df)) == cleaned
    assert len(cleaned) == len({row["timestamp"] for row in rows})


@pytest.mark.parametrize("widths", [[], ["15min", "1 month"], ["90s"]])
def test_bucketize_many_fails_fast_on_invalid_widths(widths):
    with pytest.raises(ValueError, match="width"):
        bucketize_many(None, widths)

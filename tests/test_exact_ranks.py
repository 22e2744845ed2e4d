"""Test exact Mann-Whitney p-values against full enumeration of rank assignments."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import comb, factorial

import numpy as np
import pyarrow as pa
import pytest

from metricloom.jobs.experiments import analyse_ab_test
from metricloom.operators.kernels.rank_splits import exact_p_values
from metricloom.operators.significance import mann_whitney_test
from tests.made_up import make_group_clicks, day
from tests.results import rows


def compute_p_values(n_control: int, n_test: int, u_stats) -> list[float]:
    sizes = (pa.repeat(size, len(u_stats)) for size in (n_control, n_test))
    return exact_p_values(*sizes, pa.array(map(float, u_stats))).to_pylist()


@pytest.mark.parametrize("n_test", range(1, 9))
def test_p_values_match_full_enumeration_for_arm_sizes_up_to_eight(n_test):
    for n_control in range(1, 9):
        splits = combinations(range(n_control + n_test), n_test)
        u_counts = Counter(sum(ranks) - comb(n_test, 2) for ranks in splits)
        mean = n_control * n_test / 2
        expected = [
            sum(
                n
                for other_u, n in u_counts.items()
                if abs(other_u - mean) >= abs(u - mean)
            )
            / u_counts.total()
            for u in u_counts
        ]
        assert compute_p_values(n_control, n_test, list(u_counts)) == expected


def test_p_values_beyond_lookup_table_match_recurrence():
    n_small, n_large = 5, 400
    u_counts = np.zeros((n_small + 1, n_small * n_large + 1), np.int64)
    u_counts[:, 0] = 1
    for wins in range(1, n_large + 1):
        for size in range(1, n_small + 1):
            u_counts[size, wins:] += u_counts[size - 1, :-wins]
    expected = 2 * u_counts[n_small].cumsum()[:1000] / comb(n_small + n_large, n_small)
    assert compute_p_values(n_large, n_small, range(1000)) == pytest.approx(
        expected, rel=1e-12
    )


def test_p_value_for_highly_unbalanced_arms_approaches_irwin_hall_limit():
    tail = Fraction(
        sum((-1) ** k * comb(8, k) * (3 - k) ** 8 for k in range(3)), factorial(8)
    )
    assert compute_p_values(8, 10**9, [3 * 10**9]) == pytest.approx(
        [2 * tail], rel=1e-6
    )


def test_uses_exact_method_only_for_small_arms_without_ties(spark):
    samples = {
        "tiny": ([1, 2, 3], [4, 5, None]),
        "tied": ([1, 1 + 1e-14, 3], [4, 5]),
        "eight": (range(8), range(8, 40)),
        "nine": (range(9), range(9, 40)),
        "one arm": ([1], []),
    }
    records = [
        (name, arm, None if value is None else float(value))
        for name, arms in samples.items()
        for arm, values in zip(("control", "test"), arms)
        for value in values
    ]
    values = spark.createDataFrame(records, "name string, arm string, value double")
    normal_p_values = dict(rows(mann_whitney_test(values, ["name"]), "name", "p_value"))
    assert rows(
        mann_whitney_test(values, ["name"], 8), "name", "method", "p_value"
    ) == [
        ("eight", "exact", 2 / comb(40, 8)),
        ("nine", "normal", normal_p_values["nine"]),
        ("one arm", "normal", None),
        ("tied", "normal", normal_p_values["tied"]),
        ("tiny", "exact", 0.2),
    ]


def test_ab_report_supports_exact_method_for_small_samples(spark, tables, target):
    feed = [
        *make_group_clicks(1, "2023-08-01", [(0, 9), (1, 9), (2, 9)]),
        *make_group_clicks(2, "2023-08-01", [(8, 9)]),
    ]
    source = tables(feed_actions=feed)
    date_range = [day("2023-08-01")] * 2
    report = analyse_ab_test(
        spark, source, target, *date_range, 1, 2, replicates=10, exact_up_to=8
    )
    assert rows(
        report.filter("metric = 'ctr' AND method = 'mann_whitney'"), "p_value"
    ) == [(0.5,)]

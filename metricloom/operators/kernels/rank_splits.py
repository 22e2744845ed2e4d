"""The exact null distribution of Mann-Whitney U, for one very small arm and one of any size.

The number of ways to split distinct values into arms of size m and n with U = u is the coefficient
of q^u in the product of (1 - q^(n + i)) / (1 - q^i) over i = 1..m (Mann and Whitney 1947). The
denominator counts integer partitions, tabulated by dynamic programming. All counts are exact.
"""

from collections import Counter
from itertools import pairwise
from math import comb, lcm

import pyarrow as pa


def exact_p_values(n_control: pa.Array, n_test: pa.Array, u_stat: pa.Array) -> pa.Array:
    """Return exact two-sided Mann-Whitney p-values, or null where U is null."""
    tables, p_values = {}, []
    for *sizes, u in zip(n_control.to_pylist(), n_test.to_pylist(), u_stat.to_pylist()):
        if u is None:
            p_values.append(None)
            continue
        n_small, n_large = sorted(sizes)
        if n_small not in tables:
            tables[n_small] = _build_partition_table(n_small)
        tail_count = _count_splits_up_to(
            min(int(u), n_small * n_large - int(u)), n_small, n_large, tables[n_small]
        )
        p_values.append(min(2 * tail_count / comb(n_small + n_large, n_small), 1.0))
    return pa.array(p_values, pa.float64())


def _count_splits_up_to(u: int, n_small: int, n_large: int, table: list[int]) -> int:
    numerator = Counter({0: 1})
    for power in range(n_large + 1, n_large + n_small + 1):
        numerator.subtract(
            {
                degree + power: coef
                for degree, coef in numerator.items()
                if degree + power <= u
            }
        )
    return sum(
        coef * _count_partitions_up_to(u - degree, n_small, table)
        for degree, coef in numerator.items()
    )


def _build_partition_table(max_part: int) -> list[int]:
    """Tabulate, for small k, the number of partitions of 0..k into parts of at most ``max_part``."""
    counts = [1] * (lcm(*range(1, max_part + 1)) * (max_part + 1))
    for part in range(1, max_part + 1):
        for total in range(part, len(counts)):
            counts[total] += counts[total - part]
    return counts


def _count_partitions_up_to(total: int, max_part: int, table: list[int]) -> int:
    """Extrapolate the partition table to ``total``, so memory does not grow with the larger arm.

    Entries spaced by a common multiple of all parts lie on a polynomial of degree ``max_part``,
    which is evaluated with Newton's forward differences.
    """
    period = len(table) // (max_part + 1)
    steps, offset = divmod(total, period)
    differences, count = table[offset::period], 0
    for order in range(max_part + 1):
        count += comb(steps, order) * differences[0]
        differences = [curr - prev for prev, curr in pairwise(differences)]
    return count

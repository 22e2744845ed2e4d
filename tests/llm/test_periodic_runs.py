"""Tests comparing suffix automaton periodic run detection with brute force on synthetic texts."""

import random
import re
from collections import Counter
from itertools import groupby, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricloom.llm.kernels.squares import SuffixAutomaton, maximal_runs
from metricloom.llm.periodic_runs import find_periodic_runs, most_repeated_run
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    get_physical_plan,
    generate_text,
)


def brute_force_periodic_runs(
    words, min_words=2, min_repeats=2
) -> list[tuple[int, int, int]]:
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_equal and size + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def compute_expected_result(text, min_words=6, min_repeats=4) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_periodic_runs(words, min_words, min_repeats)
    dropped = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    return (
        len(words),
        tuple(runs),
        " ".join(w for i, w in enumerate(words) if i not in dropped),
    )


def make_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices(["a", "A", "b", "é", "c\xa0d"], k=rng.randint(1, 2))
    return make_nested_repeats(rng, depth - 1) * rng.randint(
        1, 6
    ) + make_nested_repeats(rng, 0)


def test_all_short_sequences_match_brute_force():
    for sequence in (*product(range(2), repeat=11), *product(range(3), repeat=7)):
        assert list(maximal_runs(sequence)) == brute_force_periodic_runs(sequence)


@given(st.lists(st.integers(0, 2), max_size=150))
def test_random_sequences_match_brute_force(sequence):
    assert list(maximal_runs(sequence)) == brute_force_periodic_runs(sequence)


def test_segments_per_word_are_logarithmic_on_worst_case_inputs():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 20_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert list(maximal_runs(fibonacci[:700])) == brute_force_periodic_runs(
        fibonacci[:700]
    )
    for sequence in (fibonacci, [0] * 20_000):
        num_segments = sum(map(len, map(SuffixAutomaton().append, sequence)))
        assert num_segments < len(sequence) * len(sequence).bit_length()


@pytest.mark.parametrize("settings", [(6, 4), (1, 2), (10, 3)])
def test_texts_and_edge_case_rows_match_brute_force(frame, settings):
    rng = random.Random(3)
    rows = [
        (
            n,
            f"{generate_text(n, n % 9)} "
            + rng.choice([" ", "\n\t", "\v"]).join(make_nested_repeats(rng)),
        )
        for n in range(300)
    ]
    # Runs must not cross row boundaries.
    rows += [(400, "x x x")] * 3 + [
        (401, "x " * 5),
        (402, "x " * 6),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = find_periodic_runs(frame(rows), *settings)
    assert Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed, row.score)
        for row in result_df.collect()
    ) == Counter(
        (doc_id, *compute_expected_result(text, *settings), "extra")
        for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_collapses_long_text_with_long_period(frame):
    pattern = " ".join(f"w{n}" for n in range(30_000))
    (row,) = find_periodic_runs(
        frame([(1, f"start {' '.join([pattern] * 4)} w0 end")])
    ).collect()
    assert list(map(tuple, row.runs)) == [(1, 120_001, 30_000)]
    assert row.collapsed == f"start {pattern} end"


def test_most_repeated_run_returns_first_on_tie(frame):
    rows = [(1, "a b " * 6 + "c " * 6), (2, "a b " * 6 + "c " * 7), (3, "none")]
    top_runs_df = find_periodic_runs(frame(rows)).select(
        "doc_id", most_repeated_run("runs")
    )
    assert set(to_row_counts(top_runs_df)) == {
        (1, (0, 12, 2)),
        (2, (12, 7, 1)),
        (3, None),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "word")]])
def test_inputs_with_fewer_than_two_words_have_no_runs(frame, rows):
    assert [row.runs for row in find_periodic_runs(frame(rows)).collect()] == [
        []
    ] * len(rows)

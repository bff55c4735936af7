import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_dirty_documents_df,
    random_text,
)
from waveframe.llm import lines
from waveframe.llm.lines import duplicate_lines, remove_duplicate_lines


def apply_random_edits(line, rng):
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", "a", "b", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_reference(spark, like_a_cluster, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "",
        "ab",
        "ba",
        "aaaaaaa",
        "ababab",
        *(random_text(seed, 3) for seed in range(25)),
    ]
    pages = [
        "\n".join(apply_random_edits(rng.choice(base_lines), rng) for _ in range(8))
        + "\nThe end"
        for _ in range(30)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *pages], -7))
    result_df = duplicate_lines(make_dirty_documents_df(spark, texts), max_edits)
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force.find_duplicate_lines(texts, max_edits)
    )


def test_removes_later_duplicates_of_any_length_and_keeps_blank_lines(spark):
    long_line = random_text(0, 20_000)
    edited_line = f"{long_line[:70_000]}!{long_line[70_001:]}"
    texts = {
        1: f"Page 1\n\n{long_line}\n",
        2: f"Page 2\n\nnews\n{edited_line}\n?{long_line}?",
        3: None,
        4: "Page 22\nnews",
    }
    assert collect_sorted_tuples(
        remove_duplicate_lines(make_dirty_documents_df(spark, texts))
    ) == [
        (1, 4, [], texts[1]),
        (2, 5, [0, 3], f"\nnews\n?{long_line}?"),
        (3, 1, [], ""),
        (4, 2, [0, 1], ""),
    ]


@given(st.text("ab", max_size=8), st.text("ab", max_size=8), st.integers(0, 3))
def test_edit_distance_is_exact_within_bound(a, b, bound):
    assert min(lines.edit_distance(a, b, bound), bound + 1) == min(
        brute_force.edit_distance(a, b), bound + 1
    )


def test_similar_lines_yield_one_candidate_pair_per_duplicate(spark):
    rows = [(doc_id, 0, f"Sign {chr(0x4E00 + doc_id)} here") for doc_id in range(500)]
    pairs_df = lines._find_candidate_pairs(
        spark.createDataFrame(rows, "doc_id long, line_no int, line string"),
        max_edits=1,
    )
    assert sorted(pairs_df.collect()) == [(doc_id, 0, 0, 0) for doc_id in range(1, 500)]


def test_empty_input(spark):
    assert remove_duplicate_lines(make_documents_df(spark, {})).collect() == []

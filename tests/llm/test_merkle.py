from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    sort_rows,
    random_text,
)
from waveframe.llm import merkle
from waveframe.llm.merkle import (
    DEFAULT_LEAF_FIELDS,
    MerkleFrontier,
    build_manifest,
    verify_documents,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
CONFLICTING_COLUMNS = [
    "tree",
    "digest",
    "position",
    "row",
    "block",
    "witness",
    "root",
    "received",
    "a.b",
]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def entries(manifest_df):
    return sort_rows(
        (*row[:6], list(map(tuple, row.witness))) for row in manifest_df.collect()
    )


@given(st.integers(1, 100), st.integers(2, 5))
def test_incremental_root_and_witnesses_match_reference(n_leaves, arity):
    leaves = [brute_force.sha256(str(i)) for i in range(n_leaves)]
    frontier = MerkleFrontier(arity)
    for leaf in leaves:
        frontier.append(leaf)
    root, witnesses = frontier.finish()
    proof_paths = [
        [(step["before"], step["after"]) for step in witness] for witness in witnesses
    ]
    assert (root, proof_paths) == brute_force.merkle_tree(leaves, arity)


def test_manifest_matches_reference_on_edge_cases_with_small_blocks(
    spark, like_a_cluster, monkeypatch
):
    # U+FF21 sorts before U+1F600 by UTF-8 bytes, but after it by UTF-16 code units.
    source_counts = {
        "hot": 28,
        None: 3,
        "": 1,
        "B": 2,
        "a": 9,
        "Ａ": 4,
        "\U0001f600": 10,
    }
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [
        (20 - n, source, ["en", None, "-"][n % 3], n or None, EDGE_CASE_TEXTS[n % 10])
        for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "hot", None, -1, "x"),
        (20, "hot", "", 0, random_text(0, 200_000)),
        (None,) * 5,
    ]
    stored_dfs, original_stored = [], merkle.stored
    monkeypatch.setattr(
        merkle,
        "stored",
        lambda *args: stored_dfs.append(original_stored(*args)) or stored_dfs[-1],
    )
    manifest_df = build_manifest(table(spark, rows), block_height=1)
    assert entries(manifest_df) == sort_rows(brute_force.merkle_manifest(rows))
    assert stored_dfs[1].agg(F.max(size("members"))).first()[0] == 3


def test_single_leaf_is_the_root(spark):
    row = (1, "web", "en", 2, "né")
    leaf = brute_force.sha256("1:13:web2:en1:23:né")
    manifest_df = build_manifest(table(spark, [row]), received=DEFAULT_LEAF_FIELDS)
    assert manifest_df.collect() == [(1, "web", 0, leaf, leaf, leaf, [], leaf, True)]


def test_verifies_only_unmodified_rows_with_valid_witnesses(spark, tmp_path):
    rows = [
        (doc_id, f"s{doc_id % 2}", "en", 5, f"text {doc_id}") for doc_id in range(9)
    ]
    build_manifest(table(spark, rows), arity=2).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    expected = brute_force.merkle_manifest(rows, arity=2)
    assert entries(manifest_df) == sort_rows(expected)

    wrong_text_row = (1, "s1", "en", 5, "text!")
    wrong_source_row = (2, "s1", "en", 5, "text 2")
    forged_leaf = when(
        col("doc_id") == 1, brute_force.merkle_leaf(wrong_text_row)
    ).otherwise(col("leaf"))
    received_df = table(
        spark, [rows[0], rows[0], wrong_text_row, wrong_source_row, (None,) * 5]
    )
    result_df = verify_documents(
        received_df, manifest_df.withColumn("leaf", forged_leaf), root=expected[0][5]
    )
    assert collect_sorted_tuples(result_df) == [
        (0, True),
        (0, True),
        (1, False),
        (2, False),
        (None, False),
    ]


def test_empty_input(spark):
    assert (
        build_manifest(table(spark, []), received=DEFAULT_LEAF_FIELDS).collect() == []
    )

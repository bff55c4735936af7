from pyspark.sql.functions import raise_error, when

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_dirty_documents_df,
    random_text,
)
from waveframe.llm.exact import find_exact_duplicates


def test_groups_duplicates_ignoring_ascii_case(spark, like_a_cluster):
    long_text = random_text(0, 200_000)
    similar_texts = [
        long_text,
        long_text.upper(),
        long_text[:-1] + "!",
        "É",
        "é",
        "ONE",
        "one ",
        "ab",
        "ba",
        *["Same old story"] * 30,
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *similar_texts], -5))
    normalized = {
        doc_id: (text or "").encode().lower() for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [
            other_id for other_id in texts if normalized[other_id] == normalized[doc_id]
        ]
        for doc_id in texts
    }
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in groups.items()
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(make_dirty_documents_df(spark, texts))
    ) == sort_rows(expected)


def test_reads_full_text_only_when_length_and_prefix_match(spark):
    def raise_on_sentinel(text):
        return when(
            text.contains("!"), raise_error("Read beyond the prefix")
        ).otherwise(text)

    docs = make_documents_df(
        spark, {1: "abcd", 2: "abcd", 3: "abce", 4: "xyz!", 5: "abcd!"}
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, raise_on_sentinel, prefix_chars=3).filter(
            "not kept"
        )
    ) == [(1, 2, 2, False)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, {})).collect() == []

from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor

from tests.conftest import configured
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_dirty_documents_df,
    make_dirty_rows,
    random_text,
)
from tests.test_output_files import plan_nodes
from waveframe.llm import token_counts
from waveframe.llm.corpus import stored, resolve_tokenizer_path
from waveframe.llm.token_counts import TokenCountCache, count_tokens

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def test_counts_match_sentencepiece_and_each_text_is_cached_once(
    spark, like_a_cluster, tmp_path
):
    tokenizer_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, random_text(0, 200_000), *["again"] * 30])
    )
    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path)
    rows = [(doc_id, text or "") for doc_id, text in make_dirty_rows(texts)]
    expected = [
        (doc_id, len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        count_tokens(
            make_dirty_documents_df(spark, texts), tokenizer_path, str(tmp_path)
        )
    ) == sort_rows(expected)
    assert TokenCountCache(spark, str(tmp_path), tokenizer_path).read().count() == len(
        {text for _, text in rows}
    )


def test_cached_counts_are_reused_only_for_the_same_tokenizer(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    docs_df = make_documents_df(spark, {1: "The", 2: "THE", 3: "a"})
    cache = TokenCountCache(spark, str(tmp_path), tokenizer_path)
    for _ in range(2):
        cache.append(
            spark.sql("SELECT unhex(sha2('the', 256)) AS digest, 99L AS n_tokens")
        )
    for _ in range(2):
        assert collect_sorted_tuples(
            count_tokens(docs_df, tokenizer_path, str(tmp_path), lower)
        ) == [(1, 3, 99), (2, 3, 99), (3, 1, 1)]
        assert cache.read().count() == 3
    byte_bpe_counts_df = count_tokens(
        docs_df, resolve_tokenizer_path("byte_bpe_50k.json"), str(tmp_path), lower
    )
    assert collect_sorted_tuples(byte_bpe_counts_df) == [
        (1, 3, 1),
        (2, 3, 1),
        (3, 1, 1),
    ]


def test_large_cache_is_not_shuffled_for_small_input(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    tokenizer_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    captured_dfs = []
    counts_df = spark.range(50_000).selectExpr(
        "unhex(sha2(string(id), 256)) AS digest", "id AS n_tokens"
    )
    TokenCountCache(spark, str(tmp_path), tokenizer_path).append(counts_df)
    monkeypatch.setattr(
        token_counts,
        "stored",
        lambda df, purpose: captured_dfs.append(df) or stored(df, purpose),
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        captured_dfs.append(
            count_tokens(
                make_documents_df(spark, {1: "77", 2: "77", 3: "a"}),
                tokenizer_path,
                str(tmp_path),
            )
        )
        results = [sorted(df.collect()) for df in captured_dfs]
    exchanges = [
        node
        for df in captured_dfs
        for node in plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
    assert results[-1] == [(1, 2, 77), (2, 2, 77), (3, 1, 1)]
    assert (
        0
        < sum(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        < 50
    )


def test_empty_input(spark, tmp_path):
    assert (
        count_tokens(
            make_documents_df(spark, {}),
            resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
            str(tmp_path),
        ).collect()
        == []
    )

"""Validate the built-in queries on realistic tables against SQL, brute force, tokenizer libraries or held-out labels."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.made_up import make_documents_df
from waveframe.llm import queries
from waveframe.llm.corpus import resolve_tokenizer_path
from waveframe.llm.toxicity import score_toxicity, train_toxicity_model


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def texts(small):
    return (
        pd.read_parquet(f"{small}/documents.parquet")
        .set_index("doc_id")["text"]
        .fillna("")
        .sort_index()
        .to_dict()
    )


def held_out(predictions_pdf, labels_path):
    assert predictions_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions_pdf["doc_id"]
    ]
    assert predictions_pdf["score"].between(0, 1).all()
    return predictions_pdf[predictions_pdf["held_out"]].merge(
        pd.read_parquet(labels_path)
    )


def test_language_id(spark, small):
    held_out_pdf = held_out(
        queries.language_id(spark, small).toPandas(), f"{small}/documents.parquet"
    )
    assert (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() >= 0.98


def test_toxicity(spark, large):
    held_out_pdf = held_out(
        queries.toxicity(spark, large).toPandas(), f"{large}/labels.parquet"
    )
    positive_rate = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] >= 0.9 and positive_rate[0] <= 0.01


def test_long_text_is_flagged_only_if_it_contains_a_toxic_passage(spark, large):
    docs_df, labels_df = (
        spark.read.parquet(f"{large}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_by_label = (
        docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .orderBy("doc_id")
        .toPandas()
        .groupby("toxic")["text"]
    )

    def predict_toxic(texts):
        scores = score_toxicity(
            make_documents_df(spark, enumerate(texts)), model
        ).collect()
        return [row.score >= 0.7 for row in sorted(scores)]

    clean_text = "\n".join(held_out_by_label.get_group(0))
    toxic_texts = held_out_by_label.get_group(1)
    midpoint = clean_text.index(" ", len(clean_text) // 2)
    passages = toxic_texts[predict_toxic(toxic_texts)][:8]
    clean_flag, *injected_flags = predict_toxic(
        [
            clean_text,
            *(
                f"{clean_text[:midpoint]} {passage}{clean_text[midpoint:]}"
                for passage in passages
            ),
        ]
    )
    assert len(clean_text) > 2_000_000 and not clean_flag and sum(injected_flags) >= 6


def test_nearest_neighbours(spark, large):
    vectors = (
        pd.read_parquet(f"{large}/embeddings.parquet")
        .set_index("vec_id")["embedding"]
        .to_dict()
    )
    expected = brute_force.nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], k=20
    )
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in queries.nearest_neighbours(spark, large).collect()
    }
    assert len(actual) == len(expected)
    assert (
        np.mean([(query_id, *match) in actual for query_id, _, *match in expected])
        >= 0.9
    )


def test_high_norm_outliers_do_not_reduce_neighbour_recall(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(4000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[7::200] *= 2
    vectors = dict(enumerate(matrix))
    pd.DataFrame(vectors.items(), columns=["vec_id", "embedding"]).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    expected = brute_force.nearest_neighbours(vectors, list(vectors)[::20], k=20)
    actual = sorted(
        map(tuple, queries.nearest_neighbours(spark, str(tmp_path)).collect())
    )
    missed = {row[::2] for row in expected} - {row[::2] for row in actual}
    assert (
        actual == expected
    ), f"{len(missed)} of {len(expected)} neighbours were missed"


def test_exact_dedup(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(queries.EXACT_DEDUP_SQL))
    actual = queries.exact_dedup(spark, small).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_simhash_dedup(spark, small, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.hamming_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(queries.simhash_dedup(spark, small).collect()) == expected


def test_suffix_array_dedup(spark, small, texts):
    assert sorted(queries.suffix_array_dedup(spark, small).collect()) == [
        (
            doc_id,
            len(mask),
            mask.sum(),
            len(brute_force.mask_to_spans(mask)),
            sha256(brute_force.remove_masked_bytes(texts[doc_id], mask)),
        )
        for doc_id, mask in brute_force.duplicate_byte_masks(texts, 100).items()
    ]


def test_line_dedup(spark, small, texts):
    # Two lines are within edit distance 1 if they match after substituting or inserting one wildcard in each.
    seen_patterns, expected = set(), []
    for doc_id, text in texts.items():
        lines, removed_line_nos = text.split("\n"), []
        for line_no, line in enumerate(lines):
            patterns = {
                hash((line[:position], line[position + width :]))
                for position in range(len(line) + 1)
                for width in (0, 1)
            }
            if line.strip():
                removed_line_nos += (
                    [] if seen_patterns.isdisjoint(patterns) else [line_no]
                )
                seen_patterns |= patterns
        deduplicated_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        )
        expected.append((doc_id, len(lines), removed_line_nos, deduplicated_text))
    assert sorted(queries.line_dedup(spark, small).collect()) == expected


def test_token_counts(spark, small, texts):
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    counts = map(len, reference_tokenizer.encode(list(texts.values())))
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in zip(texts, counts)
    ]
    assert sorted(queries.token_counts(spark, small).collect()) == expected


def test_bpe_round_trip(spark, small, texts, byte_bpe):
    encodings = byte_bpe.encode_batch(list(texts.values()), add_special_tokens=False)
    assert sorted(queries.bpe_round_trip(spark, small).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(byte_bpe.decode(token_ids, skip_special_tokens=False)),
        )
        for doc_id, token_ids in zip(texts, (encoding.ids for encoding in encodings))
    ]


def test_sequence_packing(spark, small, texts, word_bpe):
    encodings = word_bpe.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    chunks_pdf = queries.sequence_packing(spark, small).toPandas()
    for chunk in chunks_pdf.itertuples():
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_pdf = chunks_pdf.sort_values(offset_col)
        assert (
            sorted_pdf.groupby(group_col)["length"].cumsum()
            == sorted_pdf[offset_col] + sorted_pdf["length"]
        ).all()
    assert chunks_pdf.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    sequence_lengths = chunks_pdf.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048


def test_embedding_dedup(spark, large, tmp_path):
    embeddings_pdf = pd.read_parquet(f"{large}/embeddings.parquet")
    matrix = np.stack(embeddings_pdf["embedding"])
    # Inject synthetic near-duplicates on both sides of the similarity threshold. Each row keeps its original label.
    noise = (
        np.random.default_rng(0).normal(size=matrix[::2].shape)
        * np.linspace(0, 0.03, len(matrix[::2]))[:, None]
    )
    matrix[::2] = matrix[np.arange(len(noise)) % 20 * 2 + 1] + noise
    embeddings_pdf.assign(embedding=list(matrix)).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    expected = np.array(
        brute_force.cosine_components(
            embeddings_pdf["vec_id"].tolist(), matrix, embeddings_pdf["label"], 0.98
        )
    )
    result_pdf = (
        queries.embedding_dedup(spark, str(tmp_path)).toPandas().sort_values("vec_id")
    )
    assert (
        result_pdf["vec_id"].tolist() == expected[:, 0].tolist()
        and (result_pdf["n_links"] <= expected[:, 1]).all()
    )
    assert result_pdf["n_links"].sum() >= 0.99 * expected[:, 1].sum() > 1000
    assert (result_pdf["component_id"] == expected[:, 2]).mean() >= 0.99
    assert result_pdf["kept"].equals(result_pdf["vec_id"] == result_pdf["component_id"])


def test_importance_resampling(spark, small, texts):
    target_texts = pd.read_parquet(f"{small}/benchmark.parquet")["text"]
    expected = brute_force.resampled(
        list(texts.items()), target_texts, 10, (1, 1, 10_000), min_words=20, seed=2024
    )
    result_df = queries.importance_resampling(spark, small)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert sorted(result_df.collect()) == [
        (doc_id, *rest) for doc_id, _, *rest in expected
    ]

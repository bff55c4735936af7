import base64
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.made_up import CONFLICTING_COLUMNS, make_documents_df, random_text
from waveframe.llm.corpus import stored

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = random_text(1, 60)
STORY = random_text(2, 3000)
CLEAN_TEXTS = {
    doc_id: random_text(doc_id, 80, "αβγδεζηθ" if doc_id % 2 else "abcdefghiklmnoprstu")
    for doc_id in range(10, 30)
}
TEXTS = CLEAN_TEXTS | {
    1: None,
    2: "12345",
    3: CLEAN_TEXTS[10].upper()[:1] + CLEAN_TEXTS[10][1:],
    4: STORY,
    5: f"{STORY} more",
    6: f"{random_text(3, 200)}<{PASSAGE}>",
    7: f"{random_text(4, 200)}({PASSAGE})",
    8: PASSAGE,
}


def make_corpus_df(spark, rows):
    texts = [text or "" for _, text in rows]
    extra_columns = {
        name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    lang = pa.array(["la" if text.isascii() else "el" for text in texts], pa.string())
    return make_documents_df(
        spark,
        rows,
        lang=lang,
        n_chars=pa.array(map(len, texts), pa.int64()),
        **extra_columns,
    )


def test_each_stage_removes_only_expected_content(spark):
    docs_df = make_corpus_df(
        spark, [*TEXTS.items(), (4, STORY), (None, random_text(5, 50))]
    )
    input_columns, remaining_ids, dropped_by_stage = docs_df.columns, {*TEXTS, None}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""), name)
        rows = docs_df.collect()
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_by_stage[-1]
        assert docs_df.columns == input_columns
    assert dropped_by_stage == [{1, 2}, {3, None}, {5}, {8}]
    expected = {doc_id: TEXTS[doc_id] for doc_id in sorted(remaining_ids)} | {
        7: f"{random_text(4, 200)}()"
    }
    assert sorted((row.doc_id, row.text, row.n_chars) for row in rows) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_end_to_end_run_packs_remaining_documents(spark, word_bpe, tmp_path):
    make_corpus_df(spark, list(TEXTS.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_lengths = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    expected_texts = CLEAN_TEXTS | {
        4: STORY,
        6: TEXTS[6],
        7: f"{random_text(4, 200)}()",
    }
    assert packed_lengths == {
        doc_id: len(word_bpe.encode(text).ids) + 1
        for doc_id, text in expected_texts.items()
    }


def test_language_stage_rejects_unknown_scripts_and_encoded_data(spark, data_root):
    # Synthetic sentences and random bytes.
    random_bytes = random.Random(0).randbytes(900)
    unknown_texts = [
        "これは日本語の文章です。" * 9,
        "Это текст о погоде. " * 9,
        base64.b64encode(random_bytes).decode(),
        random_bytes.hex(),
    ]
    known_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    docs_df = known_df.unionByName(
        make_documents_df(spark, enumerate(unknown_texts, -9)), allowMissingColumns=True
    )
    retained_ids = [
        row.doc_id
        for row in STAGES["language_id"](spark, docs_df, "").select("doc_id").collect()
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * known_df.count()


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("language_id", {3}),
        ("exact_dedup", {2, 3}),
        ("simhash_dedup", {1, 3}),
        ("suffix_array_dedup", {1, 2, 3}),
        ("sequence_packing", {1, 2, 3}),
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(spark, name, left):
    texts = {1: None, 2: "", 3: random_text(7, 200_000)}
    rows = STAGES[name](spark, make_corpus_df(spark, list(texts.items())), "").collect()
    assert {row.doc_id for row in rows} == left
    assert name == "sequence_packing" or all(
        (row.text or "") == (texts[row.doc_id] or "") for row in rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, name):
    assert STAGES[name](spark, make_corpus_df(spark, []), "").collect() == []

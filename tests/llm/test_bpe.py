from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_dirty_documents_df,
    make_dirty_rows,
    random_text,
)
from waveframe.llm.bpe import (
    build_lexicon,
    decode_documents,
    encode_documents,
    encode_texts,
)
from waveframe.llm.byte_bpe import ByteBpeTokenizer
from waveframe.llm.corpus import resolve_tokenizer_path
from waveframe.llm.lexicon import Lexicon, compile_transducer

BYTE_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t 　'stmd1!é",
    "re",
    "ll",
    "ve",
    " the",
    "aaa",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def rules():
    return ByteBpeTokenizer(Path(resolve_tokenizer_path(BYTE_BPE_FILE)).read_bytes())


@pytest.fixture(scope="module")
def compiled(tmp_path_factory):
    def compile_lexicon(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words"
        path.write_bytes(compile_transducer(entries))
        return Lexicon(path)

    return compile_lexicon


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer(rules, compiled, byte_bpe, texts):
    lexicon = compiled(
        {word.encode(): byte_bpe.encode(word).ids for word in TEXT_FRAGMENTS}
    )
    encoded = encode_texts(pa.array(texts), rules, lexicon)
    assert encoded.to_pylist() == [
        byte_bpe.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert rules.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(rules, byte_bpe, ids):
    decoded = rules.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [byte_bpe.decode(ids, skip_special_tokens=False)]


@settings(deadline=None)
@given(data=st.data())
def test_lexicon_lookup_matches_only_compiled_entries(compiled, data):
    word_strategy = st.lists(st.sampled_from([0, 97, 255]), max_size=5).map(bytes)
    entries = data.draw(
        st.dictionaries(
            word_strategy, st.lists(st.integers(0, 2), min_size=1, max_size=4)
        )
    )
    query_words = [*entries, *data.draw(st.lists(word_strategy))]
    actual = compiled(entries).lookup(pa.array(query_words, pa.binary()))
    assert actual.to_pylist() == [entries.get(word, []) for word in query_words]


def test_transducer_shares_common_suffixes(compiled):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert compiled(entries).arcs == len("abc" + "ing" + "ed") + 1


def test_encode_decode_round_trip(spark, like_a_cluster, byte_bpe, tmp_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 100_000),
                "a" * 50_001,
                random_text(1, 500).replace(" ", ""),
            ]
        )
    )
    docs = make_dirty_documents_df(spark, texts)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    decoded_df = decode_documents(
        encode_documents(
            docs,
            tokenizer_path,
            build_lexicon(docs, tokenizer_path, str(tmp_path), 500),
        ),
        tokenizer_path,
    )
    rows = [(doc_id, text or "") for doc_id, text in make_dirty_rows(texts)]
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, byte_bpe.encode(text).ids, text) for doc_id, text in rows
    )


def test_lexicon_keeps_most_frequent_words_and_rejects_mismatched_vocabulary(
    spark, tmp_path
):
    docs = make_documents_df(spark, {1: " the cat the dog", 2: " dog the cat once"})
    lexicon_path = build_lexicon(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), str(tmp_path), max_words=2
    )
    token_ids = Lexicon(lexicon_path.removeprefix("file:")).lookup(
        pa.array([b" the", b" cat", b" dog", b" once"])
    )
    assert token_ids.value_lengths().to_pylist() == [1, 1, 0, 0]
    with pytest.raises(ValueError, match="was not built for"):
        encode_documents(
            docs, resolve_tokenizer_path("word_bpe_49k.json"), lexicon_path
        )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpeTokenizer(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_decode_skips_null_and_invalid_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 64, -1])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_tuples(
        decode_documents(encoded_df, resolve_tokenizer_path(BYTE_BPE_FILE)).drop("ids")
    ) == [(1, ""), (2, "a")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = make_documents_df(spark, {})
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    assert (
        encode_documents(
            docs, tokenizer_path, build_lexicon(docs, tokenizer_path, str(tmp_path))
        ).collect()
        == []
    )

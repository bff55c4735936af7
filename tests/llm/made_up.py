"""Test data builders. All texts, including insults and malformed characters, are synthetic."""

import random

import pyarrow as pa

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "size",
    "digest",
    "row",
    "group",
    "spans",
    "score",
    "fingerprint",
    "length",
    "_salt",
    "found",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 345 ...",
    "One",
    "two words",
    "İstanbul ÀÉ ẞ ΟΔΟΣ é ́x ﬁ",
    "日本語のテキスト　と 😀👍🏽  x y\x85z\x1c!",
    "nul\x00byte <|endoftext|> <s> </s> <unk> <|startoftext|>x",
    "I'm sure they'll've 'twas ''s  don't\n\n  'd",
]


def random_text(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents_df(spark, rows, **extra_columns):
    """Create a documents DataFrame from a dict or (id, text) pairs, with extra columns as keyword arguments."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    doc_id = pa.array([row[0] for row in rows], pa.int64())
    text = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_id, "text": text} | extra_columns)
    ).repartition(3)


def make_dirty_rows(texts):
    """Return the (id, text) pairs of ``texts``, plus two duplicate rows and one row with a null id."""
    rows = list(texts.items())
    return [*rows, rows[0], rows[-1], (None, rows[-1][1])]


def make_dirty_documents_df(spark, texts):
    """Create a DataFrame from :func:`make_dirty_rows`, with extra columns that collide with internal column names."""
    rows = make_dirty_rows(texts)
    return make_documents_df(
        spark,
        rows,
        **{name: ["theirs"] * (len(rows) - 1) + [None] for name in CONFLICTING_COLUMNS}
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows):
    return sorted(rows, key=repr)

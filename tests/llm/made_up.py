"""Synthetic test documents: generated text and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from hostsieve.runtime import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count hash content kept keep_id size score Shard slot bucket row rank listed_id label copies spans start end "
    "component_id offset length weight counts origin place ids shared signature a.b"
).split()


def generate_words(seed, count):
    """Generate random words in which even short n-grams are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiounrstlm", k=rng.randint(3, 8))) for _ in range(count)
    ]


def replace_words(words, positions, prefix="x"):
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text, source) tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, source in rows
    ]
    return create_small_dataframe(spark, records, SCHEMA).coalesce(3)


def documents(spark, texts):
    return create_documents_df(
        spark, [(doc_id, text, "web") for doc_id, text in texts.items()]
    )


def labels(spark, rows):
    return create_small_dataframe(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in rows],
        "doc_id long, label int",
    )


_PLAIN = " ".join(generate_words(1, 80))
_LONG = generate_words(2, 60_000)

EDGE_CASE_TEXTS = {
    -5: _PLAIN,
    0: None,
    1: "",
    2: " \t\n\x0b\x0c\r",
    3: "one",
    4: "ONE",
    5: "É é x y \x00 😀 <|endoftext|> ann@mail.example 10.0.0.1",
    6: _PLAIN,
    7: "the greater of two texts",
    8: " ".join(_LONG),
    9: " ".join(replace_words(_LONG, {59_990})),
    10: "z" * 200_000,
    11: "spam " * 400,
    2**62: _PLAIN.upper(),
}

# The documents above, plus a duplicate row, a conflicting row for ID 7, and rows with null IDs.
EDGE_CASE_ROWS = [
    *[
        (doc_id, text, (None, "", "web")[i % 3])
        for i, (doc_id, text) in enumerate(EDGE_CASE_TEXTS.items())
    ],
    (-5, _PLAIN, None),
    (7, "a lesser text", "web"),
    (None, _PLAIN, "web"),
    (None, None, None),
]


def odd_documents(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def no_documents(spark):
    return create_documents_df(spark, []).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def texts_of(result):
    """Assert that the passthrough columns from `odd_documents` are preserved and return (doc_id, text) pairs."""
    rows = result.toArrow().to_pylist()
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert all(row[name] == "clash" for row in rows for name in CONFLICTING_COLUMNS)
    return [(row["doc_id"], row["text"]) for row in rows]

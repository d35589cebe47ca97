"""Small synthetic corpora for tests."""

import random

from worthline.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "Ünï 😀 ΣΑΣ\xa0x\u2028y",
    "\ufeffa\r\nb",
]


def make_documents(spark, texts, source="site"):
    """Create a documents DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    rows = [
        (n, text, "en", source, text and len(text) or 0) for n, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def words(n_words, seed):
    """Generate random words that share no 5-gram with those from other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghjkmpquvxz", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]


def make_prose(n_words, seed):
    return " ".join(words(n_words, seed))


def make_fuzz_texts(fragments, n_texts, longest, seed=0):
    """Concatenate random ``fragments`` into texts to exercise edge cases at their boundaries."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest)))
        for _ in range(n_texts)
    ]


def column(df, name):
    """Collect the values of a column, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda r: r[0])
    ]

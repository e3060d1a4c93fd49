"""Helpers for building small corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from curbside.operators.frames import local_frame

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "岚汐 😀 İstanbul ß",
    "\x00\r\n…",
    "a" * 70_000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "size weight label score rank shard_ fingerprint first count identity _identity _IDENTITY_ _position _amount "
    "_block _source _key _cut _copy text_hash target copies group start length vector cell a.b"
).split()


def documents(spark, texts):
    """Create a two-partition DataFrame of texts with sequential IDs starting at 0."""
    return local_frame(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def apply_to_texts(spark, function, texts) -> list:
    """Apply a column function to each text and return the results in input order."""
    return [
        value
        for _, value in sorted(
            documents(spark, texts).select("doc_id", function("text")).collect()
        )
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko ri tu me sa lo ni"
) -> str:
    """Generate random sentences from the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) + "." * (rng.random() < 0.12)
        for _ in range(num_words)
    )

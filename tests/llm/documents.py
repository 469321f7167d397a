"""Helpers for building small document DataFrames for tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedworks.runtime import create_local_df

SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "so", "ti", "vü", "we", "xa", "yo"]
# Names of the operators' intermediate and output columns, plus some names that need quoting.
COLLIDING_COLUMN_NAMES = (
    """row_key blob node label count score threshold rejected secrets shard slot pool
    ids start end seed item item_id term terms fingerprint licenses tile keeper size features a.b
    block class_id tokens holder versions""".split()
)


def generate_text(seed: object, word_count: int) -> str:
    """Generate ``word_count`` random words in sentences and paragraphs, deterministic per seed."""
    rng, parts = random.Random(str(seed)), []
    for _ in range(word_count):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).rstrip(" ,.\n") + "."


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with the document schema from ``(doc_id, text)`` rows."""
    document_rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_local_df(spark, document_rows, schema).coalesce(3)


def add_colliding_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("mine") for name in COLLIDING_COLUMN_NAMES})


LONG_TEXT = generate_text("long", 110_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "?! \x01"),
    (
        5,
        "😀 İstanbul 漢字 e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}ΣΑΣ <|endoftext|> it's",
    ),
    (None, generate_text("no id", 90)),
    (None, None),
    (6, generate_text("repeated row", 90)),
    (6, generate_text("repeated row", 90)),
    (6, generate_text("repeated id", 90)),
    (-(2**63), generate_text("lowest id", 90)),
    (2**63 - 1, LONG_TEXT),
]

"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.frames import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for intermediate or output columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "row key words lines windows quality kept content origin part place position row_no name size draw rate copies "
    "owner target tilt cut col node group digest n_words spans margin n_tokens tokens a.b back`tick"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of id, text and optional language and source."""
    return create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS),
        F.expr("map(1, 2) AS settings"),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words interspersed with English stop words. Repeated trigrams are very unlikely."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if position % 5 == 4
            else "".join(rng.choices("aeioubdklmnrst", k=6))
        )
        for position in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c ", "en", "web"),
    (4, "One", "en", None),
    (5, "ONE", None, "web"),
    (6, "É é\x00nul  nbsp  😀😀 " + "x" * 200, "fr", "books"),
    (7, generate_text(7, 80), "en", "web"),
    (7, generate_text(7, 80), "en", "web"),
    (7, generate_text(70, 90), "en", "books"),
    (None, generate_text(7, 80), "en", "web"),
    (None, generate_text(8, 60), "en", None),
    (None, None, None, None),
    (-(2**63), generate_text(9, 200_000), "en", "books"),
]

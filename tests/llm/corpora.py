"""Small synthetic corpora with edge-case rows for testing the operators."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorgrid.runtime import create_local_df

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "digest",
    "count",
    "length",
    "spans",
    "n",
    "_0",
    "a.b",
    "x`y",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, returning '' for None."""
    return (text or "").translate(_LOWER_ASCII)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aenrtuéhos")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return null, empty, blank, tiny, non-ASCII and very long texts, plus duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "One",
        "Ünï ÇODE 𝔘 中文 \x00 é",
        generate_text(1, 60_000),
    ]
    duplicate_row = (first_id + 50, generate_text(2, 60))
    null_id_rows = [
        (None, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_text(5, 60)),
        *null_id_rows,
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus the columns in `CONFLICTING_COLUMNS`."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))

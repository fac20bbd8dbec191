"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.python_rows import create_small_df

Doc = tuple[int | None, str | None]

# Column names used by the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row block size digest claim winner place score shard position first key record ids label"
    " anchor toxic judged n_words n_tokens length offset start brevity group _salt"
).split()


def generate_prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rank = int(vocabulary ** rng.random())
        word = "".join(
            "bdfgkmnprt"[int(digit)] + "aeou"[rank % 4] for digit in str(rank)
        )
        return word + rng.choice(["", "", "", "", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(n_words))


def edge_case_docs() -> list[Doc]:
    """Return documents with nulls, blank and very long texts, ties, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, generate_prose(1, 40)),
        (None, None),
        (4, generate_prose(2, 150_000)),
        (5, "x" * 70_000),
        *[(6, generate_prose(3, 30))] * 2,
        (7, generate_prose(3, 30)),
        (7, generate_prose(4, 30)),
        (-8, "Ünï\xa0cödé \x00 🚀🚀 don't <|endoftext|>\n\n  İ"),
        (2**62, "one"),
    ]


def documents(
    spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with operator column names."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(pattern, (text or "").translate(lowercase_table))

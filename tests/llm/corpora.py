"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' temporary columns or require quoting.
CLASHING_NAMES = [
    "hits",
    "scan",
    "kept",
    "lines",
    "removed_lines",
    "fingerprint",
    "component",
    "doc_order",
    "doc_hash",
    "score",
    "keep",
    "part",
    "ids",
    "carried_2",
    "_salt",
    "a.b",
    "odd`name",
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, vocab_size: int = 5000
) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(vocab_size)}"
    return " ".join(words)


def make_near_duplicates_with_distractors(
    n_duplicates: int, n_distractors: int
) -> list[tuple]:
    """Return near-duplicates of one line, then distractors that mix one of its words with more frequent words."""
    shared_words = [f"kin{i}" for i in range(20)]
    near_duplicates = [
        " ".join([*shared_words, f"member{i}"]) for i in range(n_duplicates)
    ]
    distractors = [
        f"{shared_words[i % 20]} {generate_random_text(random.Random(i), 30, 100)}"
        for i in range(n_distractors)
    ]
    return list(enumerate(near_duplicates + distractors))


def sort_rows(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)

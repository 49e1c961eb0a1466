"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that the operators use for output and intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc Doc_ row row_no results tie origin original rank bounds keeper kept fingerprint n_words licenses secrets "
    "shard slot host verdict length offset count all some a.b `"
).split()

_STOP_WORDS = "the of and to in is that with".split()
_SYLLABLES = "ka lo mi ren sto val tu pe dor ash ine qui".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate multi-line text from stop words and random pseudo-words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def edge_case_rows() -> list[tuple]:
    """Return null and duplicate IDs, duplicate rows, and texts that are null, blank, non-ASCII or span blocks."""
    long_text = generate_text(1, 90_000)
    duplicate_text = generate_text(2, 80)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n\x0b\x0c\r"),
            (4, "one"),
            (5, "Émile ÉMILE 😀\xa0x K\x00\x1c\x85"),
            (-6, long_text),
        ],
        *[
            (7, duplicate_text),
            (7, duplicate_text),
            (7, generate_text(3, 60)),
            (None, duplicate_text),
            (None, generate_text(4, 50)),
            (None, None),
            (None, None),
        ],
        (2**62, long_text[520_000:530_000].replace(" ", "\t ")),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        create_map(lit("name"), lit(name)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select("*", *extra_cols, lit(None).cast("string").alias("lang"))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]

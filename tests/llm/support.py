"""Helpers for building small document and vector DataFrames. All text is synthetic test data."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.operators.frames import create_small_df


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def vectors(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "vec_id long, vector array<long>")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "a.b")})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def random_words(generator: random.Random, count: int) -> list[str]:
    return [
        "".join(generator.choices("aeioubdklmnrsté", k=generator.randint(2, 9)))
        for _ in range(count)
    ]


def prose(generator: random.Random, lines: int = 4) -> str:
    def random_sentence() -> str:
        return (
            " ".join(random_words(generator, generator.randint(5, 14))).capitalize()
            + "."
        )

    return "\n".join(
        " ".join(random_sentence() for _ in range(3)) for _ in range(lines)
    )


def junk(generator: random.Random, lines: int = 3) -> str:
    add_noise = generator.choice(
        [
            lambda words: "!! ".join(words).upper(),
            lambda words: "### ".join(words),
            lambda words: f"{words[0]} " * 30,
        ]
    )
    return "\n".join(add_noise(random_words(generator, 30)) for _ in range(lines))

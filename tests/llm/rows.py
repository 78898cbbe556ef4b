"""Small made-up documents, odd ones included, for the text operators' tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(words))


def texts(seed: int = 1, count: int = 40) -> list[str | None]:
    """Random texts that share passages, with copies, nulls, blanks, repeats and non-ASCII words."""
    draw = random.Random(seed)
    passages = [sentence(draw, n) for n in (12, 25, 60)]
    made: list[str | None] = [None, "", " \n\t ", "word", "a b " * 60, "aaaa" * 40, "é ü ß ñ " * 12]
    while len(made) < count:
        parts = [sentence(draw, draw.randint(1, 40)) for _ in range(3)]
        parts.insert(draw.randrange(4), draw.choice(passages))
        made.append(draw.choice([" ", "\n"]).join(parts))
    return [*made, made[10], made[11], made[12] + "\n"]


def documents(spark: SparkSession, made: list[str | None]) -> DataFrame:
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", None if i % 7 == 0 else f"s{i % 3}", i, "en") for i, t in enumerate(made)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, source string, team long, lang string")

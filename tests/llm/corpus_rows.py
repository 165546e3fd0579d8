"""Small document tables, made up for the tests of the training-data operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, n_words long, score double, kept string"


def prose(seed: int, words: int) -> str:
    """Made-up sentences without any repetition to speak of."""
    draw = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "dor", "ni", "po"]
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


def table(spark, texts):
    """Documents with the columns that operators must leave alone, some named like their results."""
    rows = [(*row, "en", 1, 0.5, "x") for row in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


# Null and empty texts, blanks, a repeated row, a repeated id with another text, a null id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, prose(5, 60)), (5, prose(6, 60)), (None, prose(7, 60)), (8, "é 😀 \x00 " * 20)]

"""Small tables for the corpus tests, odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two", "\t tab\x0bvt\x0cff\r\nend ", "É ß 漢字 emoji 😀", "same line\nsame line"]


def sentence(rng: random.Random, n: int, vocabulary: int = 60) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [(k, t, "en", None, 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

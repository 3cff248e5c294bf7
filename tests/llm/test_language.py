"""Language identification: accuracy on text it was not trained on, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS, documents
from weftlog.llm.language import _code_lengths, identify, language_report, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_report(spark, folder).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.97


def test_code_lengths_are_those_of_a_prefix_code():
    counts = np.random.default_rng(0).poisson(0.3, (6, 6, 6))
    assert (np.exp(-_code_lengths(counts)).sum(-1) <= 1 + 1e-9).all()


def test_a_rare_language_is_learned(spark):
    rows = [(k, "aaa bbb aab " * 9, "x") for k in range(3000)] + [(3000 + k, "ccd dcd ddc " * 9, "y") for k in range(5)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20)
    assert model.languages == ["x", "y"]
    assert [r.lang_pred for r in identify(documents(spark, ["aab bbb", "dcd ccd"]), model).orderBy("doc_id").collect()] == ["x", "y"]


def test_odd_rows(spark):
    rows = [(1, "aaa bbb aab " * 9, "x"), (2, "éé çé éç " * 9, "y"), (3, None, "x"), (4, "zz", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(labelled)
    texts = [*ODD_TEXTS, "aab bba", "éçé", "ab" * 3_000_000, "12 !?"]
    found = [(r.lang_pred, 0 <= r.score <= 1) for r in identify(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert all(ok for _, ok in found)
    assert [f for f, _ in found[:4]] == ["und"] * 4 and [f for f, _ in found[-4:]] == ["x", "y", "x", "und"]
    none = identify(documents(spark, ["text"]), train(labelled.limit(0))).first()
    assert (none.lang_pred, none.score) == ("und", 0.0)

"""Quality and toxicity on made-up texts with made-up labels."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbonstar.llm import quality, toxicity


def prose(rng, n):
    return " ".join(rng.choices(["the", "river", "ran", "past", "old", "mills", "and", "quiet", "fields", "of", "barley", "under", "rain"], k=n)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(1), []
    for i in range(400):
        good, toxic = i % 4 > 0, i % 5 == 0
        text = prose(rng, rng.randint(20, 200))
        if toxic:
            words = text.split()
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgs", "blefted", "blefting"]))
            text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good), int(toxic), "kept"))
    rows += [(900, None, 1, 0, "kept"), (901, "", None, None, "kept"), (902, "x" * 300_000, 1, 0, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, score string")


def test_quality_tells_shouting_from_prose(labelled):
    model = quality.fit(quality.with_statistics(labelled, ["quality"]))
    scored = quality.add_quality(labelled, model).where("doc_id < 900").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.98
    kept = quality.keep_good(labelled, model)
    assert kept.columns == labelled.columns and kept.where("doc_id < 900 and quality = 0").count() == 0


def test_toxic_words_and_their_inflections_are_found(spark, labelled):
    model = toxicity.fit(labelled)
    scored = toxicity.add_toxicity(labelled, model).where("doc_id < 900").toPandas()
    assert (scored.predicted == scored.toxic).mean() > 0.98
    text = "rain " * 50 + "blefted zorgs blefters " + "rain " * 50
    found = toxicity.add_toxicity(spark.createDataFrame([(text,)], "text string"), model).first()
    assert found["passages"] == "50:53" and found["predicted"] == 1


def test_models_without_labels_still_score_every_row(labelled):
    none = labelled.limit(0)
    assert quality.add_quality(labelled, quality.fit(quality.with_statistics(none, ["quality"]))).where("score between 0 and 1").count() == 403
    assert toxicity.add_toxicity(labelled, toxicity.fit(none)).where("score between 0 and 1").count() == 403


def test_segments_equal_those_of_a_recursive_search():
    def search(value, at=0):
        best = max(((value[a:b].sum(), a - b, -a) for a in range(len(value)) for b in range(a + 1, len(value) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a, b = -best[2], -best[2] - best[1]
        return [*search(value[:a], at), (at + a, at + b, best[0]), *search(value[b:], at + b)]

    rng = np.random.default_rng(2)
    for _ in range(300):
        value = rng.normal(-0.2, 1, rng.integers(0, 14))
        found, wanted = toxicity.maximal_segments(value), search(value)
        assert [f[:2] for f in found] == [w[:2] for w in wanted]


@pytest.mark.parametrize(("report", "label", "least"), [(quality.quality_report, "quality", 0.97), (toxicity.toxicity_report, "toxic", 0.93)])
def test_held_out_accuracy(spark, report, label, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    right = report(spark, root).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > least

"""Fingerprints of made-up texts."""

import random

from pyspark.sql import functions as F

from carbonstar.llm.fingerprints import add_signs, likeness


def test_an_unspaced_half_stays_alike_beside_spaced_prose(spark):
    draw = random.Random(1)
    rows = []
    for _ in range(40):
        text = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(1000))
        prose = " ".join(f"word{draw.randrange(10**6)}" for _ in range(70))
        rows.append((text, f"{text[:500]} {prose}", f"{text[:500]} {text[500:]}"))
    df = spark.createDataFrame(rows, "text string, half string, spaced string")
    for name in df.columns:
        df = add_signs(df, name, f"{name}_signs")
    half, spaced = df.select(F.avg(likeness("text_signs", "half_signs")), F.avg(likeness("text_signs", "spaced_signs"))).first()
    # 498 of about 1,070 runs are in both, and a sign needs two of them.
    assert abs(half - (498 / 1070) ** 2) < 0.05
    assert spaced > 0.9

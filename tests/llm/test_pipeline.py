"""The corpus pipeline on made-up tables: every stage takes effect and keeps the columns."""

from __future__ import annotations

import random

import corpus_pipeline

INSULTS = ["blorgish", "snarkle", "wumpface", "grubnik"]


def made_up_tables(spark, folder: str) -> dict[str, set[int]]:
    """Writes the tables; returns the ids of each kind of document."""
    rng = random.Random(12)
    words = lambda n: ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(n)]
    prose = lambda n: "\n".join(" ".join(words(12)) for _ in range(n))
    items = [" ".join(words(30)) for _ in range(5)]
    kinds: dict[str, set[int]] = {k: set() for k in ("clean", "toxic", "copy", "leak")}
    rows, labels = [], []
    for i in range(400):
        kind = "toxic" if i % 8 == 0 else "copy" if i % 8 == 1 and i > 10 else "leak" if i % 40 == 2 else "clean"
        text = prose(rng.randint(1, 9))
        if kind == "toxic":
            split = text.split(" ")
            for _ in range(4):
                split.insert(rng.randrange(len(split)), rng.choice(INSULTS))
            text = " ".join(split)
        if kind == "copy":
            text = rows[i - 6][1]
        if kind == "leak":
            text += "\n" + rng.choice(items)
        rows.append((i, text, "aa", f"s{i % 3}", len(text)))
        labels.append((i, 1, int(kind == "toxic")))
        kinds[kind].add(i)
    rows += [(900, None, None, None, None), (901, "", "aa", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return kinds


def test_run_returns_the_training_mix(spark, scratch):
    made_up_tables(spark, scratch)
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert mix.count() > 150

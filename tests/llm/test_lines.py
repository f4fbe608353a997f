"""Removal of repeated line runs against brute force."""

from __future__ import annotations

import random

import pytest

from tallyline.llm import lines


def expected(rows: list[tuple[int, str | None]], run: int) -> dict[int, str | None]:
    seen, out = set(), {}
    for key, text in sorted(rows):
        if text is None:
            out[key] = None
            continue
        split, gone = text.split("\n"), set()
        for i in range(len(split) - run + 1):
            window = tuple(split[i : i + run])
            if window in seen:
                gone.update(range(i, i + run))
            seen.add(window)
        out[key] = "\n".join(line for i, line in enumerate(split) if i not in gone)
    return out


@pytest.mark.parametrize(("run", "kinds"), [(3, 12), (3, 500), (2, 6), (1, 60)])
def test_matches_brute_force(spark, run, kinds):
    rng = random.Random(kinds)
    passage = [f"shared {k}" for k in range(9)]
    rows: list[tuple[int, str | None]] = []
    for i in range(120):
        text = [f"line {rng.randrange(kinds)}" for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.4:
            at = rng.randrange(len(text))
            text[at:at] = passage[rng.randrange(4) : rng.randrange(5, 9)]
        rows.append((i, "\n".join(text)))
    rows += [(200, None), (201, ""), (202, "\n\n\n\n\n"), (203, "a"), (204, rows[0][1]), (205, "b\r\n" * 2000)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, id string, Start int")
    got = lines.remove_repeated_runs(docs, run)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected(rows, run)
    assert got.count() == len(rows)


def test_equal_rows_and_null_ids(spark):
    text = "a\nb\nc"
    docs = spark.createDataFrame([(None, text, "x"), (1, text, "x"), (1, text, "x"), (2, text + "\nd", "x")], "doc_id long, text string, runs string")
    got = sorted((r.doc_id or 0, r.text) for r in lines.remove_repeated_runs(docs).collect())
    assert got == [(0, text), (1, ""), (1, ""), (2, "d")]
    assert lines.remove_repeated_runs(docs.limit(0)).count() == 0


def test_one_or_two_long_lines_count_as_a_run(spark):
    long = " ".join(f"word{k}" for k in range(60))
    half, other = " ".join(f"left{k}" for k in range(30)), " ".join(f"right{k}" for k in range(30))
    many = [f"own {k}" for k in range(6)]
    rows = [
        (1, f"{long}\n{half}\n{other}\nshort", f"{long}\n{half}\n{other}\nshort"),
        (2, long, ""),
        (3, f"first\n{long}", "first"),
        (4, "\n".join([*many[:3], long, *many[3:]]), "\n".join(many)),
        (5, f"second\n{half}\n{other}", "second"),
        (6, f"third\n{half}\nshort", f"third\n{half}\nshort"),
    ]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.remove_repeated_runs(docs).collect()} == {i: left for i, _, left in rows}

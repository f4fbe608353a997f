"""Raw text files: line numbers, line ends and names, in batches and as a stream.  All lines are made up."""

from __future__ import annotations

import os
import re

import pytest

from tallyline import cli
from tallyline.sources.landed import read_landed, read_landed_stream
from tallyline.sources.text_files import follow_text_files, read_text_files

FILES = {
    "a.txt": "one\ntwo\r\nthree\rfour",
    "sub folder/b +%41.log": "\n\n  x \t\n\u0085mid dle\n",
    "sub folder/dt=2026-03-01/hr=05/c": "".join(f"line {i} {'y' * (i % 90)}\n" for i in range(4000)),
    "empty": "",
    "_skipped": "no\n",
    "sub folder/_a=b": "no\n",
    ".hidden": "no\n",
}


def write(folder: str, names: list[str]) -> None:
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(FILES[name])


def expected(names: list[str]) -> list[tuple]:
    rows = []
    for name in names:
        if os.path.basename(name)[0] not in "_.":
            lines = re.split(r"\r\n|\r|\n", FILES[name])
            rows += [(name, i + 1, line) for i, line in enumerate(lines if lines[-1] else lines[:-1])]
    return sorted(rows)


def got(frame) -> list[tuple]:
    return sorted((r.file_name, r.line_no, r.line) for r in frame.collect())


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_numbers_count_through_the_splits_of_a_file(spark, scratch, small_splits):
    write(f"{scratch}/in", list(FILES))
    lines = read_text_files(spark, f"{scratch}/in", numbered=True, folder=f"{scratch}/in")
    assert lines.columns == ["file_name", "line_no", "line"]
    assert got(lines) == expected(list(FILES))
    some = read_text_files(spark, [f"{scratch}/in/a.txt", f"{scratch}/in/sub*"], numbered=True, folder=f"{scratch}/in")
    assert got(some) == expected([n for n in FILES if n == "a.txt" or n.startswith("sub")])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange hash" not in plan and "Exchange range" not in plan


def test_a_stream_gives_the_same_lines_in_any_portions(spark, scratch, small_splits):
    names = list(FILES)
    for portion in (names[2:4], names[:1], names[4:] + names[1:2]):
        write(f"{scratch}/in", portion)
        follow_text_files(spark, f"{scratch}/in", f"{scratch}/lines", f"{scratch}/checkpoint").awaitTermination()
    assert got(spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/lines")) == expected(names)


def test_jobs_and_streams_start_from_raw_text(spark, scratch):
    write(f"{scratch}/text_lines", list(FILES))
    assert got(read_landed(spark, scratch, "text_lines")) == expected(list(FILES))
    with pytest.raises(ValueError, match="landing_dir"):
        read_landed_stream(spark, scratch, "text_lines")
    cli.main(["stream_word_counts", scratch, f"{scratch}/out"], spark)
    words = {r.word: r.n for r in spark.read.parquet(f"{scratch}/out/table").collect()}
    assert words["line"] == 4000 and words["one"] == 1 and "no" not in words

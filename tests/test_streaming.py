"""Streaming jobs: results equal the batch jobs; restarts neither lose nor repeat."""

from __future__ import annotations

import os
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tallyline.plans import text, traffic, weblog
from tallyline.sources.landed import LANDED_SCHEMA, read_landed, read_landed_stream
from tallyline.streaming import counts as streams
from tests.support import assert_rows, landed, rows_of


def _land_in_files(spark, df, folder, files):
    """Write ``df`` as ``files`` parquet files, one after another, oldest first."""
    parts = df.withColumn("__part", F.abs(F.hash("file_name", "line_no")) % files)
    for i in range(files):
        path = os.path.join(folder, f"chunk={i:03d}")
        parts.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def _stream(spark, folder, max_files=1):
    return (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", str(max_files))
            .option("recursiveFileLookup", "true").parquet(folder))


def test_word_count_stream_resumes_without_double_counting(spark, sf001, scratch):
    lines = read_landed(spark, sf001, "text_lines")
    landing = os.path.join(scratch, "landing")
    _land_in_files(spark, lines, landing, 2)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for q in streams.start_word_count(_stream(spark, landing), table, ckpt):
        q.awaitTermination()
    # Restart on the same checkpoint with a new file landed in between.
    extra = spark.createDataFrame([("late.txt", 1, "zzz-late a")], LANDED_SCHEMA)
    extra.coalesce(1).write.parquet(os.path.join(landing, "late2"))
    for q in streams.start_word_count(_stream(spark, landing), table, ckpt):
        q.awaitTermination()
    expected = text.word_count(lines.unionByName(extra))
    assert_rows(streams.word_counts(spark, table), rows_of(expected))


def test_traffic_stream_totals_and_quarantine(spark, sf001, scratch):
    lines = read_landed(spark, sf001, "traffic_log")
    landing = os.path.join(scratch, "landing")
    _land_in_files(spark, lines, landing, 3)
    table, quarantine, ckpt = (os.path.join(scratch, n) for n in ("table", "quarantine", "ckpt"))
    for q in streams.start_traffic_totals(_stream(spark, landing), table, quarantine, ckpt):
        q.awaitTermination()
    assert_rows(streams.traffic_totals(spark, table), rows_of(traffic.traffic_totals_job(spark, sf001)))
    assert_rows(streams.traffic_quarantine(spark, quarantine), rows_of(traffic.traffic_quarantine_job(spark, sf001)))


def test_page_views_stream_counts_and_rejects(spark, sf001, scratch):
    lines = read_landed(spark, sf001, "pv_log")
    landing = os.path.join(scratch, "landing")
    _land_in_files(spark, lines, landing, 3)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for q in streams.start_page_views(_stream(spark, landing), table, ckpt):
        q.awaitTermination()
    assert_rows(streams.page_views(spark, table), rows_of(weblog.page_views_job(spark, sf001)))
    assert_rows(streams.page_view_rejects(spark, table), rows_of(weblog.page_view_rejects_job(spark, sf001)))


# Builds a made-up traffic log line for the tests.
def _traffic_line(millis: int, phone: str, up: int) -> str:
    return "\t".join([str(millis), phone, "ap", "ip", "host", "", "1", "1", str(up), "0", "200"])


def test_hourly_stream_keeps_or_drops_late_lines(spark, scratch):
    hour = 3_600_000
    base = 1_772_323_200_000  # 2026-03-01 00:00 UTC
    # Spark drops rows behind the watermark of the batch before, so the late
    # line comes two batches after the newest time moved on.
    batches = [
        [_traffic_line(base + 10 * hour, "p", 1)],
        [_traffic_line(base + 20 * hour, "p", 2)],
        [_traffic_line(base + 21 * hour, "p", 8)],
        [_traffic_line(base + 10 * hour + 5, "p", 4), "x\tp\tshort"],  # 11 hours late
    ]
    landing = os.path.join(scratch, "landing")
    for i, batch in enumerate(batches):
        rows = [(f"traffic/f{i}.log", j + 1, line) for j, line in enumerate(batch)]
        path = os.path.join(landing, f"chunk={i:03d}")
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))

    def run(lateness, name):
        table, ckpt = os.path.join(scratch, name, "table"), os.path.join(scratch, name, "ckpt")
        for q in streams.start_traffic_hourly(_stream(spark, landing), table, ckpt, lateness):
            q.awaitTermination()
        return {r["hour"].hour: r["up"] for r in streams.traffic_hourly(spark, table).collect()}

    assert run(streams.KEEP_LATE, "keep") == {10: 5, 20: 2, 21: 8}
    assert run(streams.DROP_LATE, "drop") == {10: 1, 20: 2, 21: 8}


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, sf001, scratch):
    lines = read_landed(spark, sf001, "text_lines")
    lines.repartition(3).write.parquet(os.path.join(scratch, "text_lines.parquet"))
    assert_rows(streams.word_count_stream_job(spark, scratch), rows_of(text.word_count(lines)))


def test_hourly_stream_keeps_lines_up_to_48_hours_late_and_ignores_future_dates(spark, scratch):
    half = 1_800_000
    base = 1_772_323_200_000  # 2026-03-01 00:00 UTC
    times = [
        [120, 121, 5000],  # at 12:00 and 12:30 on the third day, and a line dated months ahead
        [144],
        [146],
        [146 - 95, 146 - 96, 5000],  # 47.5 and 48 hours late
        [148],
        [148 - 95],
    ]
    lines = [[_traffic_line(base + t * half, "p", 1) for t in batch] for batch in times]
    for i, batch in enumerate(lines):
        arrived = max(t for t in times[i] if t < 5000) if i not in (3, 5) else 148
        name = f"traffic/dt=2026-03-{1 + arrived // 48:02d}/hr={arrived % 48 // 2:02d}/f{i}.log"
        rows = [(name, j + 1, line) for j, line in enumerate(batch)]
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/chunk={i:03d}")
        for q in streams.start_traffic_hourly(_stream(spark, f"{scratch}/landing"), f"{scratch}/table", f"{scratch}/ckpt"):
            q.awaitTermination()
    got = streams.traffic_hourly(spark, f"{scratch}/table")
    assert got.agg({"lines": "sum"}).first()[0] == sum(map(len, times))
    assert got.count() == len({t // 2 for batch in times for t in batch})


def test_late_drop_job_drops_exactly_the_late_lines(spark, sf001):
    from tallyline.plans import traffic
    from tallyline.sources.landed import arrival_hour, arrival_ranges, read_landed

    lines = read_landed(spark, sf001, "traffic_log")
    on_time = F.when(F.col("hour") <= arrival_hour("file_name") + F.expr(streams.LONGEST_FILE), F.col("hour"))
    kept = traffic.kept(traffic.parse_traffic_log(lines)).select("file_name", on_time.alias("hour")).toPandas()
    newest, expected = None, 0
    for low, high in arrival_ranges(lines, streams.ARRIVALS):
        part = kept[(kept.file_name >= low) & (kept.file_name <= high)]
        late = False if newest is None else part.hour <= newest - pd.Timedelta(streams.DROP_LATE)
        expected += len(part) - int(np.sum(late))
        newest = max(x for x in (newest, part.hour.max()) if x is not None)
    got = streams.traffic_hourly_late_drop_stream_job(spark, sf001).agg({"lines": "sum"}).first()[0]
    assert got == expected < len(kept)


def test_reading_a_changelog_takes_a_snapshot_and_the_batches_after_it(spark, scratch, monkeypatch):
    from tallyline.streaming import changelog, counts

    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 3)
    table, said = f"{scratch}/table", []
    for number in range(8):
        landed(spark, [f"w{number % 3} both"], f"in/{number}").coalesce(1).write.mode("append").parquet(f"{scratch}/in/text_lines.parquet")
        said += [f"w{number % 3}", "both"]
        lines = read_landed_stream(spark, f"{scratch}/in", "text_lines")
        for query in counts.start_word_count(lines, table, f"{scratch}/checkpoint"):
            query.awaitTermination()
        assert_rows(counts.word_counts(spark, table), sorted((w, said.count(w)) for w in set(said)))
    read = counts.word_counts(spark, table).inputFiles()
    assert any("_snapshots" in f for f in read) and len({f.rsplit("/", 2)[1] for f in read}) <= 4

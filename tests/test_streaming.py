"""Streaming jobs: arrival order, restarts and the event-time watermark."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from caudal.operators import popularity
from caudal.sources import rating_lines, tables
from caudal.streaming import daily_counts, ingest, profiles


def test_profile_stream_equals_batch_over_split_arrivals(spark, sf001, scratch):
    ratings = tables.ratings(spark, sf001)
    src = f"{scratch}/src"
    parts = ratings.randomSplit([0.3, 0.3, 0.4], seed=5)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{src}/{i}")
    q = profiles.start_profile_stream(spark, f"{src}/*/*.parquet", f"{scratch}/ck", f"{scratch}/out",
                                      max_files_per_trigger=1)
    q.awaitTermination()
    # a restart after a stop continues from the checkpoint
    parts[2].write.parquet(f"{src}/2")
    q = profiles.start_profile_stream(spark, f"{src}/*/*.parquet", f"{scratch}/ck", f"{scratch}/out")
    q.awaitTermination()
    got = sorted(map(tuple, profiles.read_profiles(spark, f"{scratch}/out").collect()))
    want = sorted(map(tuple, popularity.item_profile(ratings, 0.05).select(
        "item_id", "n_ratings", "avg_rating", "segment").collect()))
    assert [g[:2] + g[3:] for g in got] == [w[:2] + w[3:] for w in want]
    assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_compacted_profiles_are_read_once_per_item(spark, scratch, monkeypatch):
    rng = random.Random(6)
    src, table = f"{scratch}/src", f"{scratch}/out"
    rows = [[(f"u{rng.randrange(9)}", f"i{rng.randrange(12)}", float(rng.randint(1, 5)), None) for _ in range(30)] for _ in range(7)]

    def arrive(i: int) -> None:
        spark.createDataFrame(rows[i], tables.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{src}/{i}")

    def run() -> None:
        profiles.start_profile_stream(spark, f"{src}/*/*.parquet", f"{scratch}/ck", table, max_files_per_trigger=1,
                                      compact_every=2).awaitTermination()

    def check(n: int) -> None:
        stars = {}
        for _, item, rating, _ in [r for part in rows[:n] for r in part]:
            stars.setdefault(item, []).append(rating)
        got = {r.item_id: (r.n_ratings, r.sum_rating) for r in profiles.latest_sums(spark, table).collect()}
        assert got == {item: (len(s), sum(s)) for item, s in stars.items()}

    for i in range(4):
        arrive(i)
    run()
    check(4)
    assert profiles.latest_rows(spark, table).count() == 12

    arrive(4)
    run()
    assert profiles.latest_rows(spark, table).count() > 12

    def stop(df, folder, batch_id):
        df.write.parquet(f"{folder}/batch={batch_id}/attempt=stopped")
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(profiles, "write_batch", stop)
        profiles.compact_profiles(spark, table)
    check(5)
    profiles.compact_profiles(spark, table)
    check(5)
    assert profiles.latest_rows(spark, table).count() == 12
    arrive(5)
    arrive(6)
    run()
    check(7)
    profiles.compact_profiles(spark, table)
    check(7)
    assert profiles.latest_rows(spark, table).count() == 12


def test_ingest_stream_restart_repeats_no_file(spark, sf001, scratch):
    lines = tables.read_table(spark, sf001, "rating_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    src = f"{scratch}/src"
    lines.where(F.col("file_name").isin(files[:20])).write.parquet(f"{src}/a")
    args = (f"{scratch}/ck", f"{scratch}/ratings", f"{scratch}/quarantine")
    ingest.start_ingest_stream(spark, f"{src}/*/*.parquet", *args).awaitTermination()
    lines.where(~F.col("file_name").isin(files[:20])).write.parquet(f"{src}/b")
    ingest.start_ingest_stream(spark, f"{src}/*/*.parquet", *args).awaitTermination()
    ingest.start_ingest_stream(spark, f"{src}/*/*.parquet", *args).awaitTermination()
    got = ingest.read_ingested(spark, f"{scratch}/ratings")
    want = rating_lines.accepted_lines(rating_lines.parse_lines(lines))
    assert got.count() == want.count() == got.select("file_name", "line_no").distinct().count()
    assert ingest.read_quarantine(spark, f"{scratch}/quarantine").count() == \
        rating_lines.rejected_lines(rating_lines.parse_lines(lines)).count()


def _line(item: str, day: dt.datetime) -> str:
    return f"u,{item},4.0,{int(day.replace(tzinfo=dt.timezone.utc).timestamp())}"


def test_daily_counts_drop_lines_more_than_a_week_late(spark, scratch):
    d = dt.datetime
    # Made-up deliveries: the second file's first line is exactly 7 days before
    # the first file's latest time (kept); its second is one second earlier (late).
    deliveries = [
        [_line("a", d(2014, 8, 10))],
        [_line("a", d(2014, 8, 3)), f"u,a,4.0,{int(d(2014, 8, 3, tzinfo=dt.timezone.utc).timestamp()) - 1}",
         _line("b", d(2014, 8, 11))],
        [_line("a", d(2014, 8, 4))],
    ]
    landing = f"{scratch}/landing"
    spark.createDataFrame([], "file_name string, line_no bigint, value string").write.parquet(f"{landing}/0")
    q = daily_counts.start_daily_counts(spark, f"{landing}/*/*.parquet", f"{scratch}/ck", f"{scratch}/out")
    try:
        for i, lines in enumerate(deliveries, start=1):
            rows = [(f"f{i}", n + 1, v) for n, v in enumerate(lines)]
            spark.createDataFrame(rows, "file_name string, line_no bigint, value string").coalesce(1).write.parquet(
                f"{landing}/{i}")
            q.processAllAvailable()
    finally:
        q.stop()
    got = {(r.item_id, str(r.day)): r.n_ratings for r in daily_counts.read_daily_counts(spark, f"{scratch}/out").collect()}
    # the 2014-08-04 line arrives after 2014-08-11 was seen: 7 days later exactly is kept
    assert got == {("a", "2014-08-10"): 1, ("a", "2014-08-03"): 1, ("b", "2014-08-11"): 1, ("a", "2014-08-04"): 1}


def _daily_deliveries():
    d = dt.datetime
    # Made-up deliveries: the second file's first line is exactly 7 days before
    # the first file's latest time (kept); its second is one second earlier (late).
    return [
        [_line("a", d(2014, 8, 10))],
        [_line("a", d(2014, 8, 3)), f"u,a,4.0,{int(d(2014, 8, 3, tzinfo=dt.timezone.utc).timestamp()) - 1}",
         _line("b", d(2014, 8, 11))],
        [_line("a", d(2014, 8, 4))],
    ]


DAILY_WANT = {("a", "2014-08-10"): 1, ("a", "2014-08-03"): 1, ("b", "2014-08-11"): 1, ("a", "2014-08-04"): 1}


def test_daily_counts_same_when_files_share_a_batch(spark, scratch):
    # all three files land before the stream starts and are taken in one batch,
    # written in reverse order so arrival is known only from the base names
    landing = f"{scratch}/landing"
    for i, lines in reversed(list(enumerate(_daily_deliveries(), start=1))):
        rows = [(f"in/f{i}", n + 1, v) for n, v in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no bigint, value string").coalesce(1).write.parquet(
            f"{landing}/{i}")
    daily_counts.start_daily_counts(spark, f"{landing}/*/*.parquet", f"{scratch}/ck", f"{scratch}/out",
                                    max_files_per_trigger=None, available_now=True).awaitTermination()
    got = {(r.item_id, str(r.day)): r.n_ratings for r in daily_counts.read_daily_counts(spark, f"{scratch}/out").collect()}
    assert got == DAILY_WANT


def daily_counts_by_hand(lines):
    """Brute force: each accepted line against the maxima of all files with a smaller base name."""
    accepted = rating_lines.accepted_lines(rating_lines.parse_lines(lines)).collect()
    latest = {}
    for r in accepted:
        base = r.file_name.rsplit("/", 1)[-1]
        latest[base] = max(latest.get(base, r.rated_at), r.rated_at)
    out = {}
    for r in accepted:
        base = r.file_name.rsplit("/", 1)[-1]
        earlier = [v for b, v in latest.items() if b < base]
        if earlier and r.rated_at < max(earlier) - dt.timedelta(days=7):
            continue
        key = (r.item_id, r.rated_at.date())
        n, total = out.get(key, (0, 0.0))
        out[key] = (n + 1, total + r.rating)
    return sorted((k[0], k[1], n, total) for k, (n, total) in out.items())


def test_daily_counts_restart_with_several_files_per_batch(spark, sf001, scratch):
    lines = tables.read_table(spark, sf001, "rating_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing = f"{scratch}/landing"
    args = (f"{landing}/*/*.parquet", f"{scratch}/ck", f"{scratch}/out")
    for i, part in enumerate([files[:7], files[7:]]):
        lines.where(F.col("file_name").isin(part)).write.parquet(f"{landing}/{i}")
        daily_counts.start_daily_counts(spark, *args, max_files_per_trigger=3, available_now=True).awaitTermination()
    daily_counts.start_daily_counts(spark, *args, available_now=True).awaitTermination()
    got = sorted(map(tuple, daily_counts.read_daily_counts(spark, f"{scratch}/out").collect()))
    want = daily_counts_by_hand(lines)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-9 for g, w in zip(got, want))


def test_file_floors_match_brute_force(spark):
    rng = random.Random(3)
    name = lambda: f"ratings-{rng.randrange(12):02d}.csv"
    for _ in range(12):
        committed = [(name(), rng.randrange(1000)) for _ in range(rng.randrange(15))]
        latest = {name(): rng.randrange(1000) for _ in range(rng.randrange(6))}
        table = spark.createDataFrame([*committed, (None, None)], "key string, note long")
        want = []
        for base in sorted(latest):
            earlier = [v for n, v in [*committed, *latest.items()] if n < base]
            if earlier:
                want.append((base, max(earlier) - 7))
        assert daily_counts.file_floors(table, latest, 7) == want


def test_replayed_batch_writes_nothing(spark, scratch):
    from caudal.streaming.common import read_batches, write_batch
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("x", T.LongType())])
    first = spark.createDataFrame([(1,), (2,)], schema)
    write_batch(first, f"{scratch}/t", 0)
    write_batch(spark.createDataFrame([(9,)], schema), f"{scratch}/t", 0)
    write_batch(spark.createDataFrame([(3,)], schema), f"{scratch}/t", 1)
    got = sorted((r.batch, r.x) for r in read_batches(spark, f"{scratch}/t", schema).collect())
    assert got == [(0, 1), (0, 2), (1, 3)]


def test_half_written_commit_marker_does_not_block_a_replay(spark, scratch):
    from caudal.streaming.common import read_batches, write_batch

    os.makedirs(f"{scratch}/_commits/batch_0/attempt_stopped/_temporary")
    rows = spark.range(3)
    assert write_batch(rows, scratch, 0)
    assert not write_batch(rows, scratch, 0)
    assert read_batches(spark, scratch, rows.schema).count() == 3

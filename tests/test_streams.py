"""Streaming jobs: results do not depend on batch boundaries, restarts or
re-delivered input. Inputs are small feeds made up for the test and landed
as several Parquet files."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from gambit.plans import feed
from gambit.session import source_dir
from gambit.streaming import csv_landing, engine_activity, latest_eval
from tests.rows import assert_same_rows, spark_rows

FEED_SCHEMA = ("update_id bigint, position_id bigint, op string, engine string, depth int, "
               "Eval string, pv array<string>, event_time timestamp_ntz, "
               "received_at timestamp_ntz")
T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def msg(uid, pos, minutes, op="upsert", engine="E1", delay_min=1, ev="+10"):
    et = T0 + dt.timedelta(minutes=minutes)
    return (uid, pos, op, engine, 20 + uid % 5, ev, ["e4", "e5"], et,
            et + dt.timedelta(minutes=delay_min))


FEED = [
    msg(1, 100, 0), msg(2, 100, 30), msg(3, 101, 5, op="delete"),
    msg(2, 100, 30),                     # re-sent copy
    msg(4, 100, 10, delay_min=60 * 24),  # arrives a day late, older event
    msg(5, 102, 70, engine="E2"), msg(6, 101, 90),
    msg(7, 103, 20, delay_min=60 * 8),   # arrives more than six hours late
]


def land(spark, root, name, rows, schema, parts):
    """Write rows as ``parts`` files of one table folder, in order."""
    path = f"{root}/{name}.parquet"
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_latest_eval_state_independent_of_batches(spark, scratch, parts):
    land(spark, scratch, "eval_updates", FEED, FEED_SCHEMA, parts)
    got = latest_eval.stream_latest_evals(spark, scratch, out=f"{scratch}/out", files_per_batch=1)
    want = latest_eval.latest_eval_state(spark.createDataFrame(FEED, FEED_SCHEMA))
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))
    row = {r.position_id: r for r in got.collect()}
    assert row[100].n_messages == 3 and row[100].event_time == T0 + dt.timedelta(minutes=30)
    assert row[101].op == "upsert"


def test_latest_eval_survives_restart_and_resends(spark, scratch):
    first, second = FEED[:4], FEED[4:] + [FEED[0]]
    land(spark, scratch, "eval_updates", first, FEED_SCHEMA, 2)
    out = f"{scratch}/out"
    latest_eval.stream_latest_evals(spark, scratch, out=out, files_per_batch=1)
    land(spark, scratch, "eval_updates", second, FEED_SCHEMA, 2)
    got = latest_eval.stream_latest_evals(spark, scratch, out=out, files_per_batch=1)
    again = latest_eval.stream_latest_evals(spark, scratch, out=out, files_per_batch=1)
    want = latest_eval.latest_eval_state(spark.createDataFrame(FEED, FEED_SCHEMA))
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))
    assert_same_rows(spark_rows(again), spark_rows(got))


def test_stream_matches_batch_merge_winners(spark, scratch):
    land(spark, scratch, "eval_updates", FEED, FEED_SCHEMA, 4)
    got = latest_eval.stream_latest_evals(spark, scratch, out=f"{scratch}/out", files_per_batch=1)
    batch = feed.latest_messages(spark.createDataFrame(FEED, FEED_SCHEMA))
    assert sorted((r.position_id, r.op, r.n_messages) for r in got.collect()) == \
        sorted((r.position_id, r.op, r.n_messages) for r in batch.collect())


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("order", [1, -1])
def test_engine_activity_sets_late_messages_aside(spark, scratch, parts, order):
    far = [msg(50, 100, 60 * 24 * 30, engine="E3")]  # a month later: no earlier message may be lost for it
    land(spark, scratch, "eval_updates", (FEED + far)[::order], FEED_SCHEMA, parts)
    out = f"{scratch}/out"
    got = {(r.engine, r.window_start): r for r in
           engine_activity.stream_engine_activity(spark, scratch, out=out, files_per_batch=1).collect()}
    late = spark.read.parquet(f"{out}/late")
    assert sorted(r.update_id for r in late.collect()) == [4, 7]
    hour0 = got[("E1", T0)]
    assert hour0.n_analyses == 3 and hour0.n_deletes == 1
    assert got[("E1", T0 + dt.timedelta(hours=1))].n_analyses == 1
    assert got[("E2", T0 + dt.timedelta(hours=1))].n_analyses == 1
    assert sum(r.n_analyses for r in got.values()) == 6


LINES_SCHEMA = "file_name string, line_no bigint, line string"
# Made-up landed CSV files: one with a byte-order mark, carriage returns and
# quoted extra column, one with reordered columns and malformed lines.
FILE_A = ["﻿Ply,GamePly,HasCastled,Eval,Result\r", "1,40,0,+15,1.0\r", " 2 , 40 ,0, #-3 ,1\r",
          "\r", "Ply,GamePly,HasCastled,Eval,Result\r", "3,40,0\r"]
FILE_B = ["Result,Eval,Ply,GamePly,HasCastled,FEN", '0.5,12.0,7,60,1,"8/8 w"', "0.25,,8,60,1,x",
          "oops", "1,2,3,4,5,6,7", "0,-40,9,60,1,x"]


def lines(name, texts):
    return [(name, i + 1, t) for i, t in enumerate(texts)]


def test_a_landing_batch_reads_its_own_lines_and_headers_only(spark, scratch):
    for i in range(3):
        rows = lines(f"{i}.csv", FILE_B)
        land(spark, scratch, "csv_lines", rows[1:] if i == 2 else rows, LINES_SCHEMA, 1)  # the last file waits for its header
        got = csv_landing.stream_landed_csv(spark, scratch, out=f"{scratch}/out", files_per_batch=1)
        if i == 1:  # earlier lines and rows are not needed again
            for name in ("lines", "rows"):
                spark.createDataFrame([], LINES_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/out/{name}")
    assert got.count() == 0
    land(spark, scratch, "csv_lines", lines("2.csv", FILE_B)[:1], LINES_SCHEMA, 1)
    got = csv_landing.stream_landed_csv(spark, scratch, out=f"{scratch}/out", files_per_batch=1)
    assert sorted((r.file_name, r.line_no) for r in got.collect()) == [("2.csv", 2), ("2.csv", 3), ("2.csv", 6)]


@pytest.mark.parametrize("header_last", [False, True])
def test_csv_landing_keeps_a_file_split_over_parts(spark, scratch, header_last):
    a = lines("b.csv", FILE_B)
    parts = [a[:2], a[2:]] if not header_last else [a[2:], a[:2]]
    for part in parts:
        land(spark, scratch, "csv_lines", part, LINES_SCHEMA, 1)
        got = csv_landing.stream_landed_csv(spark, scratch, out=f"{scratch}/out", files_per_batch=1)
    assert sorted(r.line_no for r in got.collect()) == [2, 3, 6]


def test_streams_resume_in_their_own_folders(spark, scratch):
    land(spark, scratch, "eval_updates", FEED[:4], FEED_SCHEMA, 1)
    latest_eval.stream_latest_evals(spark, scratch, files_per_batch=1)
    engine_activity.stream_engine_activity(spark, scratch, files_per_batch=1)
    folder = source_dir(spark, "stream_eval_updates", f"{scratch}/eval_updates.parquet")
    batches = spark.read.parquet(f"{folder}/changes").select("batch_id").distinct().count()
    land(spark, scratch, "eval_updates", FEED[4:], FEED_SCHEMA, 1)
    got = latest_eval.stream_latest_evals(spark, scratch, files_per_batch=1)
    assert spark.read.parquet(f"{folder}/changes").select("batch_id").distinct().count() == batches + 1
    assert got.count() == len({m[1] for m in FEED})
    assert sum(r.n_analyses for r in engine_activity.stream_engine_activity(spark, scratch, files_per_batch=1).collect()) == 5


def test_small_files_share_a_batch(spark, scratch):
    land(spark, scratch, "eval_updates", FEED, FEED_SCHEMA, 8)
    for name, stream in (("changes", latest_eval.stream_latest_evals), ("windows", engine_activity.stream_engine_activity)):
        stream(spark, scratch, out=f"{scratch}/{name}")
        batches = {r[0] for r in spark.read.parquet(f"{scratch}/{name}/{name}").select("batch_id").distinct().collect()}
        assert batches == {0}

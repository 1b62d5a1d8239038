"""Laws that tie the jobs together, and the tokenizer and overflow rules on rows built here.

Windowing raw rows then counting equals counting per batch then windowing;
the incremental window without its zeros is the filtered window and the plain
one; the last batch of the running state is the total count; the snapshot
upsert and the sensor export agree with the totals; and no result depends on
the number of shuffle partitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import split_tokens
from tidewater.plans import lines, queue, sensor
from tidewater.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import table_folder

    return table_folder(request.param)


def test_window_of_rows_then_count_equals_windowed_count(spark, folder):
    assert _rows(lines.window_rows_word_count(spark, folder)) == _rows(lines.window_word_count(spark, folder))


def test_incremental_without_zeros_is_filtered_and_plain(spark, folder):
    nonzero = lines.window_incremental(spark, folder).where(F.col("cnt") != 0)
    filtered = lines.window_word_count_filtered(spark, folder)
    plain = lines.window_word_count(spark, folder)
    assert _rows(nonzero) == _rows(filtered) == _rows(plain)


def test_last_running_state_is_the_total(spark, folder):
    state = lines.running_state_by_key(spark, folder)
    last = state.agg(F.max("batch_id")).first()[0]
    totals = lines.running_word_count(spark, folder)
    assert _rows(state.where(F.col("batch_id") == last).select("word", "cnt")) == _rows(totals)
    per_batch = lines.socket_word_count(spark, folder).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    assert _rows(per_batch) == _rows(totals)


def test_upsert_snapshot_counts_are_the_totals(spark, folder):
    snapshot = jobs.word_state_upsert(spark, folder)
    assert _rows(snapshot.select("word", "cnt")) == _rows(lines.running_word_count(spark, folder))


def test_sensor_export_grows_each_id_by_its_tokens(spark, folder):
    before = sensor.sensor_row_counts(spark, folder).select("id", F.col("rows").alias("before"))
    after = jobs.sensor_export(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("after"))
    totals = lines.running_word_count(spark, folder).select(F.col("word").alias("id"), "cnt")
    grown = after.join(before, "id", "left").join(totals, "id", "left").select(
        "id", (F.col("after") - F.coalesce("before", F.lit(0))).alias("grown"), F.coalesce("cnt", F.lit(0)).alias("cnt")
    )
    assert grown.where(F.col("grown") != F.col("cnt")).count() == 0


def _fingerprint(df):
    """Row count and the sum of 64-bit row hashes: equal for equal multisets, computed without collecting rows."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


@pytest.mark.parametrize("job", ["socket_word_count", "window_incremental", "running_state_by_key"])
def test_results_do_not_depend_on_partition_count(spark, folder, job):
    fn = getattr(lines, job)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = _fingerprint(fn(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert few == _fingerprint(fn(spark, folder))


def test_tokenizer_on_odd_lines(spark):
    # Made-up lines covering every splitting rule: runs of spaces, edge spaces, blanks, tabs, no-break and
    # zero-width spaces, quotes, composed and decomposed accents, and NULL.
    rows = [
        (1, "a  b"), (2, " a"), (3, "a  "), (4, ""), (5, "   "), (6, None),
        (7, "x\ty\r"), (8, "\u00a0a\u200bb"), (9, "It's  \"quoted\","), (10, "\u00e9 e\u0301"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    got = {i: t for i, t in df.select("line_id", split_tokens("line").alias("t")).collect()}
    assert got[1] == ["a", "", "b"]
    assert got[2] == ["", "a"]
    assert got[3] == ["a"]
    assert got[4] == [""]
    assert got[5] == []
    assert got[6] is None
    assert got[7] == ["x\ty\r"]
    assert got[8] == ["\u00a0a\u200bb"]
    assert got[9] == ["It's", "", '"quoted",']
    assert got[10] == ["\u00e9", "e\u0301"]


def test_int_wrap_matches_32_bit_arithmetic(spark):
    # Made-up sums near and past the 32-bit limits.
    totals = [0, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 3 * 2**31 + 5, -(5 * 2**31) - 7]
    df = spark.createDataFrame([(t,) for t in totals], "total bigint")
    got = [r[0] for r in df.select(queue.wrap_int32("total")).collect()]
    want = [((t + 2**31) % 2**32) - 2**31 for t in totals]
    assert got == want

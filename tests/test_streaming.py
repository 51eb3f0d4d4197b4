"""Streaming jobs: the final table equals the batch answer, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cinelens import expected_sql as S
from cinelens import queries as Q
from cinelens.sources.schemas import TABLE_SCHEMAS
from cinelens.streaming import jobs as ST
from tests.compare import assert_same, duck_rows
from tests.conftest import data_root

CASES = [
    (Q.stream_catalog_ingest, S.ROWS_INGESTED_PER_FILE),
    (Q.stream_latest_ratings, S.CURRENT_REFRESH_PER_TITLE),
    (Q.stream_daily_update_counts, S.ON_TIME_REFRESHES_PER_DAY),
    (Q.closed_daily_update_counts, S.ON_TIME_REFRESHES_PER_CLOSED_DAY),
    (Q.stream_late_update_quarantine, S.QUARANTINED_REFRESHES),
    (Q.stream_word_frequency, S.WORD_FREQUENCY_ALL_TITLES),
    (Q.stream_actor_credit_counts, S.ACTOR_CREDITS_PER_PERSON_ID),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def _split_table(root: str, table: str, parts: int, order_by: str | None = None) -> list[str]:
    """Cut a table into ``parts`` parquet files, in arrival order when ``order_by`` is given."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet"))
    if order_by:
        data = data.sort_by(order_by)
    folder = tempfile.mkdtemp(prefix=f"cinelens-{table}-chunks-")
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stream_in_two_runs(spark, table, chunks, start, order_by=None):
    """Feed the first half of the chunks, stop, add the rest and restart from the checkpoint."""
    src = tempfile.mkdtemp(prefix="cinelens-src-")
    work = tempfile.mkdtemp(prefix="cinelens-stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    half = len(chunks) // 2
    for batch in (chunks[:half], chunks[half:]):
        for path in batch:
            os.link(path, os.path.join(src, os.path.basename(path)))
        stream = (spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFilesPerTrigger", 2)
                  .parquet(src))
        start(stream, out, ckpt)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restarted_streams_give_the_batch_answer(spark, scale):
    root = data_root(scale)
    chunks = _split_table(root, "rating_updates", 6, order_by="received_at")
    out = _stream_in_two_runs(spark, "rating_updates", chunks, ST.start_daily_update_counts)
    assert_same(ST.read_daily_update_counts(spark, out), root, S.ON_TIME_REFRESHES_PER_DAY)
    out = _stream_in_two_runs(spark, "rating_updates", chunks, ST.start_latest_ratings)
    assert_same(ST.read_latest_ratings(spark, out), root, S.CURRENT_REFRESH_PER_TITLE)
    out = _stream_in_two_runs(spark, "rating_updates", chunks, ST.start_quarantine_late_updates)
    assert_same(ST.read_quarantined_updates(spark, out), root, S.QUARANTINED_REFRESHES)

    chunks = _split_table(root, "titles", 5)
    out = _stream_in_two_runs(spark, "titles", chunks, ST.start_running_word_counts)
    assert_same(ST.read_running_word_counts(spark, out), root, S.WORD_FREQUENCY_ALL_TITLES)

    chunks = _split_table(root, "tsv_lines", 4)
    out = _stream_in_two_runs(spark, "tsv_lines", chunks, ST.start_ingest_deliveries)
    assert_same(ST.read_ingested_counts(spark, out), root, S.ROWS_INGESTED_PER_FILE)
    _, parsed = duck_rows(root, S.DELIVERED_CREDITS)
    assert ST.read_ingested_table(spark, out, "credits").count() == len(parsed)


@pytest.mark.parametrize("order", ["ascending", "descending"])
@pytest.mark.parametrize("only_closed,sql", [(False, S.ON_TIME_REFRESHES_PER_DAY), (True, S.ON_TIME_REFRESHES_PER_CLOSED_DAY)])
def test_daily_counts_do_not_depend_on_reading_order(spark, order, only_closed, sql):
    root = data_root("odd")
    chunks = _split_table(root, "rating_updates", 6, order_by=[("updated_at", order)])
    out = _stream_in_two_runs(spark, "rating_updates", chunks,
                              lambda s, o, c: ST.start_daily_update_counts(s, o, c, only_closed=only_closed))
    assert_same(ST.read_daily_update_counts(spark, out), root, sql)


def test_open_days_are_held_back(spark, tmp_path):
    """Each batch publishes only days that ended two days or more before the latest refresh seen."""
    chunks = _split_table(data_root("odd"), "rating_updates", 6, order_by="received_at")
    out = _stream_in_two_runs(spark, "rating_updates", chunks,
                              lambda s, o, c: ST.start_daily_update_counts(s, o, c, only_closed=True))
    clock = {r._batch: r.reached for r in spark.read.parquet(os.path.join(out, "clock")).collect()}
    published = spark.read.parquet(os.path.join(out, "published")).selectExpr("_batch", "unix_micros(window_start) AS start").collect()
    assert published and len(clock) > 2
    for r in published:
        assert r.start + 3 * 86_400_000_000 <= max(t for b, t in clock.items() if b <= r._batch)


def test_restarted_actor_counts(spark):
    root = data_root("sf0.01")
    titles = spark.read.parquet(os.path.join(root, "titles.parquet"))
    people = spark.read.parquet(os.path.join(root, "people.parquet"))
    chunks = _split_table(root, "credits", 4)
    out = _stream_in_two_runs(
        spark, "credits", chunks,
        lambda s, o, c: ST.start_running_actor_credit_counts(s, titles, people, o, c))
    assert_same(ST.read_running_actor_credit_counts(spark, out, people), root, S.ACTOR_CREDITS_PER_PERSON_ID)


def test_streams_read_a_table_stored_as_a_folder(spark, small_root, tmp_path):
    spark.read.parquet(f"{small_root}/titles.parquet").repartition(3).write.parquet(str(tmp_path / "titles.parquet"))
    expected = {tuple(r) for r in Q.stream_word_frequency(spark, small_root).collect()}
    assert expected and {tuple(r) for r in Q.stream_word_frequency(spark, str(tmp_path)).collect()} == expected

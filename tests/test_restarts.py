"""Streams, batch merges and the study run survive stops and replays."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclens.plans import report
from civiclens.plans.inputs import population_by_year
from civiclens.plans.report import read_manifest, run_study, socio_crime_report_run, study_outputs
from civiclens.plans.tables import yearly_rates
from civiclens.plans.upsert import STATE_COLUMNS, merge_batches
from civiclens.sources.loaders import current_requests
from civiclens.sources.raw import read_raw, table_path
from civiclens.streaming import jobs as S
from tests.oracle_check import diff, rows_of_spark


def _split_into_files(src: str, out_dir: str, parts: int, seed: int, repeat_every: int = 0) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files in shuffled row order.

    With ``repeat_every`` > 0, every n-th row is written again into a later
    file, so a repeat arrives in another micro-batch than its original.
    """
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [idx[i::parts] for i in range(parts)]
    if repeat_every:
        for i, chunk in enumerate(chunks[:-1]):
            chunks[i + 1] = chunks[i + 1] + chunk[::repeat_every]
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(table.take(chunk), path)
        paths.append(path)
    return paths


def _stage(files: list[str], feed_dir: str, upto: int) -> None:
    import shutil

    for p in files[:upto]:
        shutil.copy(p, f"{feed_dir}/{p.rsplit('/', 1)[1]}")


def test_latest_request_stream_restarts_without_loss(spark, sf01, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/parts")
    os.makedirs(f"{scratch_dir}/feed")
    files = _split_into_files(table_path(sf01, "service_requests"), f"{scratch_dir}/parts", 6, seed=3)
    ck, sink = f"{scratch_dir}/ck", f"{scratch_dir}/sink"
    _stage(files, f"{scratch_dir}/feed", 3)
    S.latest_requests_stream(spark, f"{scratch_dir}/feed", ck, sink, files_per_batch=1)
    _stage(files, f"{scratch_dir}/feed", 6)
    S.latest_requests_stream(spark, f"{scratch_dir}/feed", ck, sink, files_per_batch=2)
    got = S.request_state_table(spark, sink)
    want = current_requests(spark, sf01).select(*STATE_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_yearly_rate_stream_counts_late_repeats_once(spark, sf01, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/parts")
    os.makedirs(f"{scratch_dir}/feed")
    files = _split_into_files(table_path(sf01, "crime_stats"), f"{scratch_dir}/parts", 5, seed=5, repeat_every=7)
    ck, sink = f"{scratch_dir}/ck", f"{scratch_dir}/sink"
    pop = population_by_year(spark, sf01)
    _stage(files, f"{scratch_dir}/feed", 2)
    S.yearly_rates_stream(spark, f"{scratch_dir}/feed", pop, ck, sink, files_per_batch=1)
    _stage(files, f"{scratch_dir}/feed", 5)
    S.yearly_rates_stream(spark, f"{scratch_dir}/feed", pop, ck, sink, files_per_batch=1)
    rows = S.BatchLog(spark, sink, S.RATE_ROWS).read()
    got = S.latest_view(rows, ["community", "year"], ["batch_id"], S.RATE_ROWS.fieldNames())
    want = yearly_rates(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_open_requests_stream_restarts_with_versions_out_of_order(spark, sf01, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/parts")
    os.makedirs(f"{scratch_dir}/feed")
    files = _split_into_files(table_path(sf01, "service_requests"), f"{scratch_dir}/parts", 4, seed=11, repeat_every=9)
    ck, sink = f"{scratch_dir}/ck", f"{scratch_dir}/sink"
    _stage(files, f"{scratch_dir}/feed", 2)
    S.open_requests_stream(spark, f"{scratch_dir}/feed", ck, sink, files_per_batch=1)
    S.BatchLog(spark, sink, S.OPEN_STATE).compact(["request_id"], ["updated_at"])
    _stage(files, f"{scratch_dir}/feed", 4)
    S.open_requests_stream(spark, f"{scratch_dir}/feed", ck, sink, files_per_batch=1)
    got = S.agency_totals(spark, sink)
    cur = current_requests(spark, sf01)
    want = cur.groupBy("agency").agg(
        F.count_if(F.col("closed_at").isNull()).alias("open_requests"), F.count(F.lit(1)).alias("total_requests")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("order", ["abc", "cba", "bca"])
@pytest.mark.parametrize("files_per_batch", [1, None])
def test_hourly_counts_follow_the_first_version_in_any_order(spark, scratch_dir, order, files_per_batch):
    import os
    from datetime import datetime, timezone

    feed, ck, sink = f"{scratch_dir}/feed", f"{scratch_dir}/ck", f"{scratch_dir}/sink"
    os.makedirs(feed)
    at = lambda hour, minute=0: datetime(2016, 5, 1, hour, minute, tzinfo=timezone.utc)
    published = {
        "a": [(1, at(9, 5), at(9, 5), "Beltline"), (2, at(9, 59), at(10), "beltline "), (3, at(10), at(10), None)],
        "b": [(1, at(9, 5), at(9, 5), "Beltline"), (2, at(11, 59), at(12), "Bowness"), (4, at(9), at(9), "Beltline")],
        "c": [(4, at(8), at(15), "Bowness"), (5, at(10, 30), at(11), "Bowness"), (3, at(10), at(11), "Bowness")],
    }
    for name in order:
        fields = [("request_id", pa.int64()), ("requested_at", pa.timestamp("us", "UTC")),
                  ("updated_at", pa.timestamp("us", "UTC")), ("community", pa.string())]
        columns = [pa.array(values, t) for values, (_, t) in zip(zip(*published[name]), fields)]
        pq.write_table(pa.table(columns, names=[f for f, _ in fields]), f"{feed}/{name}.parquet")
        if files_per_batch:
            S.first_versions_stream(spark, feed, ck, sink, files_per_batch)
    S.first_versions_stream(spark, feed, ck, sink, files_per_batch)
    rows = {(r.hour, r.community, r.requests) for r in S.hourly_totals(spark, sink).select(F.hour("window_start").alias("hour"), "community", "requests").collect()}
    assert rows == {(9, "BELTLINE", 3), (10, None, 1), (10, "BOWNESS", 1)}


def test_batch_merge_resumes_and_replays_idempotently(spark, sf01, scratch_dir):
    versions = read_raw(spark, sf01, "service_requests")
    # Versions arrive out of order: each batch is a hash slice of all versions,
    # and the last batch repeats the first two, so old and repeated versions
    # reach the merge after newer ones.
    slot = F.abs(F.xxhash64("request_id", "updated_at")) % 8
    batches = {f"part {k}": versions.filter(slot == k) for k in range(8)} | {"repeats": versions.filter(slot <= 1)}
    state_dir = f"{scratch_dir}/state"
    broken = versions.withColumn("status", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        merge_batches(spark, {**{k: batches[k] for k in list(batches)[:3]}, "part 3": broken}, state_dir)
    part = merge_batches(spark, {k: batches[k] for k in list(batches)[:5]}, state_dir)
    want = current_requests(spark, sf01).select(*STATE_COLUMNS)
    assert 0 < part.count() < want.count()
    final = merge_batches(spark, batches, state_dir)  # batches published after a complete merge count too
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    again = merge_batches(spark, {**batches, "all again": versions}, state_dir)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_study_run_resumes_and_reports_every_output(spark, data_dir, scratch_dir, monkeypatch):
    root = str(data_dir / "sf0.001")
    run_dir = f"{scratch_dir}/run"
    outputs = study_outputs(2016, 2015, tuple(range(2012, 2017)))

    def stopped(spark, catalogue):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(report, "study_outputs", lambda *args: [*outputs[:5], (outputs[5][0], stopped, {})])
        run_study(spark, root, run_dir)
    assert read_manifest(spark, run_dir).count() == 5
    manifest = {r.output: r.rows for r in run_study(spark, root, run_dir).collect()}
    assert set(manifest) == {name for name, _, _ in outputs}
    for name, build, _ in outputs:
        assert manifest[name] == build(spark, root).count(), name


def test_study_run_sees_new_rows(spark, data_dir, scratch_dir):
    import shutil

    root = f"{scratch_dir}/catalogue"
    shutil.copytree(data_dir / "sf0.001", root, copy_function=shutil.copyfile)  # writable, unlike the samples
    count = lambda: {r.output: r.rows for r in socio_crime_report_run(spark, root, f"{scratch_dir}/out").collect()}["census_snapshot"]
    before = count()
    path = table_path(root, "community_census")
    table = pq.read_table(path)
    pq.write_table(pa.concat_tables([table, table.slice(0, 2)]), path)
    assert count() == before + 2


def test_prepared_inputs_give_the_same_outputs(spark, sf01, scratch_dir):
    from civiclens.plans.staging import prepare_catalogue

    catalogue = prepare_catalogue(spark, sf01, f"{scratch_dir}/inputs")
    again = prepare_catalogue(spark, sf01, f"{scratch_dir}/inputs")
    assert again == catalogue
    for name, build, _ in study_outputs(2016, 2015, tuple(range(2012, 2017))):
        a, b = build(spark, sf01), build(spark, catalogue)
        assert not diff(rows_of_spark(a), rows_of_spark(b)), name


def test_compacted_log_reads_the_same_table(spark, sf01, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/parts")
    os.makedirs(f"{scratch_dir}/feed")
    files = _split_into_files(table_path(sf01, "service_requests"), f"{scratch_dir}/parts", 6, seed=5)
    ck, sink = f"{scratch_dir}/ck", f"{scratch_dir}/sink"
    log = S.BatchLog(spark, sink, S.REQUEST_STATE)
    _stage(files, f"{scratch_dir}/feed", 3)
    S.latest_requests_stream(spark, f"{scratch_dir}/feed", ck, sink, files_per_batch=1)
    log.compact(["request_id"], ["updated_at"])
    snap = log.snapshot()
    assert snap is not None and snap[1] == 2
    _stage(files, f"{scratch_dir}/feed", 6)
    S.latest_requests_stream(spark, f"{scratch_dir}/feed", ck, sink, files_per_batch=1)
    want = current_requests(spark, sf01).select(*STATE_COLUMNS)
    before = S.request_state_table(spark, sink)
    assert before.exceptAll(want).count() == 0 and want.exceptAll(before).count() == 0
    log.compact(["request_id"], ["updated_at"])
    assert log.snapshot()[1] == 5
    after = S.request_state_table(spark, sink)
    assert after.exceptAll(want).count() == 0 and want.exceptAll(after).count() == 0
    log.compact(["request_id"], ["updated_at"])
    assert log.snapshot()[1] == 5

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from smogline.operators import alerts as A
from smogline.operators.stations import station_key
from smogline.plans import messages as M
from smogline.plans import streams as S
from smogline.session import METHOD_LIMIT_CONF
from smogline.streaming import consumer as C
from smogline.streaming.alerts import AlertFollower, current_alerts
from tests.conftest import data_dir


def stage_files(folder, cuts):
    """Split the message table into landing files at the given offsets (not chunk-aligned)."""
    table = pq.read_table(f"{folder}/reading_messages.parquet").sort_by([("offset", "ascending")])
    land = tempfile.mkdtemp(prefix="landing-")
    bounds = [0, *cuts, 10**12]
    for i in range(len(bounds) - 1):
        mask = [bounds[i] <= o < bounds[i + 1] for o in table.column("offset").to_pylist()]
        part = table.filter(mask)
        pq.write_table(part, os.path.join(land, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(land, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return land


def batch_rows(spark, folder):
    return sorted(tuple(r) for r in M.cleaned_readings(spark, folder).collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    folder = data_dir("sf0.001")
    land = stage_files(folder, [37, 250, 251, 480])
    tables = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    C.run_consumer(spark, C.message_stream(spark, land), tables)
    C.run_consumer(spark, C.message_stream(spark, land), tables)
    got = sorted(tuple(r) for r in C.read_output(spark, tables, "cleaned").select(*S.CLEANED_OUTPUT).collect())
    assert got == batch_rows(spark, folder)
    raw = C.read_output(spark, tables, "raw")
    assert raw.count() == raw.select("partition", "offset").distinct().count()


def test_retried_epoch_replaces_its_rows(spark):
    folder = data_dir("sf0.001")
    messages = spark.read.parquet(f"{folder}/reading_messages.parquet")
    tables = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    consumer = C.ReadingConsumer(spark, tables)
    stops = [RuntimeError("stopped after both writes")]

    def stop_once(running, epoch):
        if stops:
            raise stops.pop()
        return running.parts

    consumer.follow = stop_once
    with pytest.raises(RuntimeError, match="stopped"):
        consumer.process(messages, 0)
    assert consumer.snapshots.latest() is None
    consumer.process(messages, 0)
    C.ReadingConsumer(spark, tables).process(messages, 0)  # repeated after it was published
    got = C.read_output(spark, tables, "cleaned")
    assert got.count() == got.select("partition", "offset").distinct().count()
    assert got.count() == M.cleaned_readings(spark, folder).count()


def test_empty_batch_writes_nothing(spark):
    tables = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    empty = spark.createDataFrame([], C.MESSAGE_SCHEMA)
    C.ReadingConsumer(spark, tables).process(empty, 0)
    assert not os.path.exists(tables.path("cleaned"))


def test_resume_reads_only_unprocessed_records(spark):
    folder = data_dir("sf0.01")
    got = S.resume_stream_after_stop(spark, folder)
    committed = {(r.partition): r.next_offset
                 for r in spark.read.parquet(f"{folder}/stream_offsets.parquet").collect()}
    rows = got.select("partition", "offset").collect()
    assert rows and all(r.offset >= committed.get(r.partition, 0) for r in rows)


def test_running_counts_match_batch(spark):
    folder = data_dir("sf0.001")
    counts = {r.station_name: r for r in S.running_station_counts_stream(spark, folder).collect()}
    stored = {}
    for r in M.cleaned_readings(spark, folder).collect():
        stored[r.station_name] = stored.get(r.station_name, 0) + 1
    for name, n in stored.items():
        assert counts[name].stored == n


def test_wide_rows_are_handled_by_compiled_code(spark):
    tables, limits = C.Tables(tempfile.mkdtemp(prefix="consumer-")), []

    def note(running, epoch):
        limits.append(int(running.snapshots.read("raw", running.parts).sparkSession.conf.get(METHOD_LIMIT_CONF)))
        return running.parts

    before = spark.conf.get(METHOD_LIMIT_CONF)
    C.run_consumer(spark, C.message_stream(spark, stage_files(data_dir("sf0.001"), [])), tables, follow=note)
    assert limits and max(limits) <= 8000
    assert spark.conf.get(METHOD_LIMIT_CONF) == before


def test_updates_hold_new_totals_of_touched_groups(spark):
    folder = data_dir("sf0.001")
    land = stage_files(folder, [100, 200])
    tables = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    C.run_consumer(spark, C.message_stream(spark, land), tables, aggregates=True, merge_every=2)
    final = {r.station_name: r for r in C.station_totals(C.read_output(spark, tables, "station_partials")).collect()}
    whole = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    C.ReadingConsumer(spark, whole).process(spark.read.parquet(f"{folder}/reading_messages.parquet"), 0)
    plain = C.station_totals(C.read_output(spark, whole, "station_partials")).collect()
    assert {r.station_name: tuple(r) for r in plain} == {k: tuple(v) for k, v in final.items()}
    updates = spark.read.parquet(tables.path("station_updates"))
    last = {}
    for r in updates.orderBy(updates["load_id"].cast("int")).collect():
        last[r.station_name] = r
    assert set(last) == set(final)
    for name, r in final.items():
        assert (last[name].received, last[name].stored) == (r.received, r.stored)


def test_epoch_completing_every_chunk_does_not_replay_pending(spark):
    # The second file completes every chunk left waiting by the first, so nothing waits
    # after it; the third epoch must not pick up the first epoch's waiting records again.
    folder = data_dir("sf0.001")
    land = stage_files(folder, [37, 200])
    tables = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    C.run_consumer(spark, C.message_stream(spark, land), tables)
    got = sorted(tuple(r) for r in C.read_output(spark, tables, "cleaned").select(*S.CLEANED_OUTPUT).collect())
    assert got == batch_rows(spark, folder)


def land(folder, name, table):
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_runs_with_open_chunks_store_every_record_once(spark, tmp_path):
    # files arrive out of offset order, over several runs, one of them without new data
    source = data_dir("sf0.001")
    table = pq.read_table(f"{source}/reading_messages.parquet").sort_by([("offset", "ascending")])
    offsets = table.column("offset").to_pylist()
    parts = [table.filter([a <= o < b for o in offsets]) for a, b in ((0, 130), (260, 10**12), (130, 260))]
    folder, tables = tmp_path / "landing", C.Tables(str(tmp_path / "out"))
    folder.mkdir()
    for run, part in enumerate([parts[0], None, parts[1], parts[2], None]):
        if part is not None:
            land(folder, f"part-{run}", part)
        C.run_consumer(spark, C.message_stream(spark, str(folder)), tables)
        stored = C.read_output(spark, tables, "raw").select("partition", "offset")
        assert stored.count() == stored.distinct().count()
    got = sorted(tuple(r) for r in C.read_output(spark, tables, "cleaned").select(*S.CLEANED_OUTPUT).collect())
    assert got == batch_rows(spark, source)
    totals = C.station_totals(C.read_output(spark, tables, "station_partials"))
    assert totals.agg({"stored": "sum"}).first()[0] == len(got)


def test_message_table_of_many_files(spark, tmp_path):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/reading_messages.parquet").repartition(3).write.parquet(
        str(tmp_path / "reading_messages.parquet"))
    got = sorted(tuple(r) for r in S.stream_readings_to_tables(spark, str(tmp_path)).collect())
    assert got == batch_rows(spark, source)


def test_resume_with_nothing_left_returns_no_rows(spark, tmp_path):
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/reading_messages.parquet")
    messages.write.parquet(str(tmp_path / "reading_messages.parquet"))
    (messages.groupBy("topic", "partition").agg({"offset": "max"}).selectExpr(
        "topic", "partition", "`max(offset)` + 1 next_offset", "current_timestamp() committed_at")
     .write.parquet(str(tmp_path / "stream_offsets.parquet")))
    assert S.resume_stream_after_stop(spark, str(tmp_path)).count() == 0


def test_offset_gaps_and_a_start_within_a_chunk_hold_nothing_back(spark):
    # as after compaction or transactions of the topic: one offset of every chunk is missing
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/reading_messages.parquet").filter("offset >= 37 and offset % 100 <> 50")
    tables = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    consumer = C.ReadingConsumer(spark, tables, aggregates=False, reordered=0)
    for epoch, (a, b) in enumerate([(0, 90), (90, 260), (260, 270), (270, 10**9)]):
        consumer.process(messages.filter(f"offset >= {a} and offset < {b}"), epoch)
        seen = messages.filter(f"offset < {b}")
        kept = C.read_output(spark, tables, "raw").select("partition", "offset").union(
            C.read_output(spark, tables, "quarantine").filter("target = 'raw'").select("partition", "offset"))
        stored = {(r.partition, r.offset) for r in kept.collect()}
        assert stored == {(r.partition, r.offset) for r in M.deduplicate(M.decode(seen)).select("partition", "offset").collect()}
        waiting = consumer.snapshots.read("pending", consumer.parts)
        assert waiting.groupBy("partition").agg({"offset": "count"}).filter("`count(offset)` >= 100").count() == 0
    got = sorted(tuple(r) for r in C.read_output(spark, tables, "cleaned").select(*S.CLEANED_OUTPUT).collect())
    assert got == sorted(tuple(r) for r in M.stored_cleaned(M.cleaned_candidates(M.deduplicate(M.decode(messages)))).collect())


def test_folders_named_by_a_snapshot_stay_few(spark):
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/reading_messages.parquet").persist()
    tables = C.Tables(tempfile.mkdtemp(prefix="consumer-"))
    consumer = C.ReadingConsumer(spark, tables, aggregates=False, merge_every=2)
    for epoch in range(5):
        consumer.process(messages.filter(f"offset div 36 = {epoch}"), epoch)
    cleaned = [p for p in consumer.parts if p.table == "cleaned"]
    assert len(cleaned) <= 4 and max(p.level for p in cleaned) >= 2
    whole = M.deduplicate(M.decode(messages.filter("offset < 180")))
    assert C.read_output(spark, tables, "raw").count() + C.read_output(spark, tables, "quarantine").filter("target = 'raw'").count() == whole.count()
    counts = C.read_output(spark, tables, "metrics").agg({"received": "sum"}).first()[0]
    assert counts == messages.filter("offset < 180").count()


def test_metrics_equal_the_batch_job(spark):
    folder = data_dir("sf0.001")
    got = S.batch_metrics(spark, folder)
    plain = M.batch_metrics(spark, folder)
    assert got.columns == plain.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def plain_alerts(rows, level):
    """Alerts by walking through each station's readings in time order."""
    stations = {}
    for name, at, index in rows:
        best = stations.setdefault(name.strip().upper(), {})
        best[at] = max(index, best.get(at, index))
    out = []
    for station, readings in stations.items():
        run = None
        for at, index in sorted(readings.items()):
            if index >= level:
                run = run or [station, at, at, None, 0, index]
                run[2], run[4], run[5] = at, run[4] + 1, max(run[5], index)
            elif run:
                out.append((*run[:3], at, *run[4:]))
                run = None
        out += [tuple(run)] if run else []
    return sorted(out, key=str)


def test_alerts_follow_late_readings_across_restarts(spark):
    # the table's readings by offset, so that those with old update times come late
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/reading_messages.parquet").persist()
    tables, level, reported = C.Tables(tempfile.mkdtemp(prefix="alerts-")), 110, {}
    for epoch, (a, b) in enumerate([(150, 300), (0, 150), (300, 10**9)]):
        C.ReadingConsumer(spark, tables, aggregates=False, follow=AlertFollower(level)).process(
            messages.filter(f"offset >= {a} and offset < {b}"), epoch)
        stored = C.read_output(spark, tables, "cleaned").select("station_name", "last_updated_datetime", "air_index").collect()
        expected = plain_alerts(map(tuple, stored), level)
        assert sorted(map(tuple, current_alerts(spark, tables).collect()), key=str) == expected and expected
        # the reports alone lead to the same alerts
        for change, *alert in spark.read.parquet(tables.path(f"alert_reports/load_id={epoch}")).collect():
            if change == "withdrawn":
                del reported[tuple(alert[:2])]
            else:
                assert (tuple(alert[:2]) in reported) == (change == "changed")
                reported[tuple(alert[:2])] = tuple(alert)
        assert sorted(reported.values(), key=str) == expected


def test_alert_split_and_joined_by_late_readings(spark):
    def at(minute):
        return dt.datetime(2026, 1, 1, 23, 50) + dt.timedelta(minutes=minute)

    rows = [("A", at(i), 120) for i in (0, 5, 15)] + [(" a ", at(20), 90), ("B", at(1), 100)]
    steps = [(rows, 2), (rows + [("A", at(7), 50)], 3), (rows + [("A", at(7), 50), ("A", at(7), 130)], 2)]
    for given, alerts in steps:
        df = spark.createDataFrame(given, "name string, at timestamp, air_index int").withColumn("station", station_key("name")).drop("name")
        found = A.alerts(A.stretches(A.highest(df), 100)).collect()
        assert len(found) == alerts and sorted(map(tuple, found), key=str) == plain_alerts(given, 100)

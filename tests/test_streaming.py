"""Streaming jobs over small message files written by the tests (made-up records)."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F

from dnsgrid.plans import streams
from dnsgrid.schemas import BASE_FIELDS, MESSAGE_SCHEMA, ODS_SCHEMA
from dnsgrid.sources.tables import read_partitioned
from dnsgrid.streaming import ingest, sinks, windows
from dnsgrid.streaming.control import run_to_end, stop_after_batches
from dnsgrid.streaming.sources import file_messages


def _record(client, domain, time, rcode="0", target="11.0.0.9"):
    return ",".join([client, domain, time, target, rcode, "1", "NS1.Example.ORG", "", "192.0.2.1"])


def _write_batches(spark, folder, batches):
    """Write each batch of (offset, topic, text) as its own file, in order."""
    ts = datetime.datetime(2026, 3, 28, 9, 0, 0)
    for i, batch in enumerate(batches):
        rows = [(off, topic, 0, ts, text.encode("utf-8")) for off, topic, text in batch]
        path = os.path.join(folder, f"part-{i:04d}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        mtime = 1_700_000_000 + i * 10
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (mtime, mtime))
    return folder


def _json(offset, record):
    return (offset, "dns-json", json.dumps({"message": record}))


def test_restart_neither_loses_nor_repeats(spark, workdir):
    batches = [[_json(10 * b + i, _record(f"11.0.{b}.{i}", "a.com", "20260328090000")) for i in range(5)]
               for b in range(6)]
    batches[3].append(batches[1][0])  # a redelivered message stays a repeat
    src_dir = _write_batches(spark, f"{workdir}/in", batches)
    table, ckpt = f"{workdir}/ods", f"{workdir}/ckpt"

    def start(trigger):
        src = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src_dir)
        return ingest.start_table_append(ingest.ods_records(src), table, ckpt, trigger=trigger)

    done = stop_after_batches(start({"processingTime": "0 seconds"}), batches=1)
    assert done >= 1
    run_to_end(start({"availableNow": True}))
    rows = read_partitioned(spark, table, ODS_SCHEMA)
    assert rows.count() == 31
    assert rows.groupBy(*rows.columns).count().where("count > 1").count() == 1


def test_upsert_replay_changes_nothing(spark, workdir):
    first = [_json(1, _record("11.0.0.1", "A.com", "20260328090000", rcode="0")),
             _json(2, _record("11.0.0.2", "b.com", "20260328090001"))]
    second = [_json(3, _record("11.0.0.1", "A.com", "20260328090000", rcode="3")),  # correction
              _json(4, _record("11.0.0.2", "b.com", "20260328090001")),             # redelivery
              _json(5, _record("11.0.0.3", "c.com", "2026032"))]                    # short time
    src_dir = _write_batches(spark, f"{workdir}/in", [first, second])
    store = f"{workdir}/store"
    for run in range(2):  # the second run replays the whole topic with a new checkpoint
        src = file_messages(spark, src_dir + "/*", max_files_per_trigger=1)
        keyed = streams.upsert_keyed_ods(spark, workdir, out=store, checkpoint=f"{workdir}/ck{run}", source=src)
        got = {r.id: r.rcode for r in keyed.collect()}
        assert got == {"11.0.0.1A.com20260328090000": 3, "11.0.0.2b.com20260328090001": 0}
        docs = streams.stream_upsert_documents(spark, workdir, out=f"{workdir}/docs",
                                               checkpoint=f"{workdir}/dk{run}",
                                               source=file_messages(spark, src_dir + "/*"))
        assert sorted((r.id, r.rcode) for r in docs.collect()) == [
            ("11.0.0.1A.com20260328090000", "3"), ("11.0.0.2b.com20260328090001", "0"),
            ("11.0.0.3c.com2026032", "0")]


def test_records_of_two_days_with_one_id_are_stored_once(spark, workdir):
    # Made-up records: the domains "a.com" and "a.com1" with times of different lengths give the same id.
    odd, plain = _record("11.0.0.1", "a.com", "120260328090000", "1"), _record("11.0.0.1", "a.com1", "20260328090000", "2")
    other = _record("11.0.0.2", "b.com", "20260328090000")
    for name, batches in {"odd_first": [odd, plain], "odd_last": [plain, odd]}.items():
        src_dir = _write_batches(spark, f"{workdir}/{name}", [[_json(i, r)] for i, r in enumerate([*batches, other])])
        source = lambda: file_messages(spark, src_dir + "/*", max_files_per_trigger=1)
        for run in range(2):
            keyed = streams.upsert_keyed_ods(spark, workdir, out=f"{workdir}/{name}_keyed", checkpoint=f"{workdir}/{name}_k{run}",
                                             source=source()).collect()
            docs = streams.stream_upsert_documents(spark, workdir, out=f"{workdir}/{name}_docs", source=source(),
                                                   checkpoint=f"{workdir}/{name}_d{run}")
            last = batches[1].split(",")
            assert sorted((r.id, r.time, r.year + r.month + r.day) for r in keyed) == [
                ("11.0.0.1a.com120260328090000", last[2], last[2][:8]), ("11.0.0.2b.com20260328090000", "20260328090000", "20260328")]
            assert docs.columns == ["id", *BASE_FIELDS]
            assert sorted((r.id, r.rcode) for r in docs.collect()) == [
                ("11.0.0.1a.com120260328090000", last[4]), ("11.0.0.2b.com20260328090000", "0")]


def _pipe(offset, client, time, domain="x.com"):
    return (offset, "dns-pipe", "|".join([client, domain, time, "11.0.0.9", "0", "1", "", "", "192.0.2.1"]))


def test_late_row_counts_in_complete_mode_and_drops_in_append(spark, workdir):
    events = [[_pipe(1, "c", "20260328100000")], [_pipe(2, "c", "20260328110000")],
              [_pipe(3, "c", "20260328110001")], [_pipe(4, "c", "20260328100005")]]
    src_dir = _write_batches(spark, f"{workdir}/in", events)

    def source():
        return file_messages(spark, src_dir + "/*", max_files_per_trigger=1)

    appended = streams.watermarked_window_counts(spark, workdir, out=f"{workdir}/wm", checkpoint=f"{workdir}/wk",
                                                 source=source())
    early = appended.where(F.col("window_start") <= datetime.datetime(2026, 3, 28, 10, 0, 5))
    assert {r.cnt for r in early.collect()} == {1}
    log, ckpt = f"{workdir}/log", f"{workdir}/ck"
    counts = windows.window_counts(windows.timed_com_events(source()), lateness="10 seconds")
    run_to_end(sinks.start_foreach(counts, lambda b, i: sinks.write_batch_log(b, i, log), ckpt,
                                   output_mode="complete"))
    final = sinks.read_batch_log(spark, log)
    last = final.where(F.col("batch_id") == final.agg(F.max("batch_id")).first()[0])
    window = last.where(F.col("window_start") == datetime.datetime(2026, 3, 28, 10, 0, 0)).collect()
    assert window[0].cnt == 2


def test_stream_equals_batch(spark, sf0001):
    from dnsgrid.plans.warehouse import messages_to_ods
    from dnsgrid.sources.tables import read_table
    streamed = streams.ingest_ods(spark, sf0001)
    batch = messages_to_ods(read_table(spark, sf0001, "dns_messages"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_pipe_csv_round_trip(spark, workdir):
    records = [_pipe(1, "a", "20260328100000"), (2, "dns-pipe", 'q"1,2|d|t|x|0|1|||r'),
               (3, "dns-pipe", "a|b|c"), (4, "dns-json", "{}")]
    src_dir = _write_batches(spark, f"{workdir}/in", [records])
    out = f"{workdir}/csv"
    rows = windows.pipe_records(file_messages(spark, src_dir + "/*"))
    run_to_end(sinks.start_csv(rows, out, f"{workdir}/ck", trigger={"availableNow": True}))
    with open(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "client_ip,domain,time,target_ip,rcode,query_type,authority_record,add_msg,dns_ip"
    back = spark.read.options(header="true", escape='"').csv(out).collect()
    assert sorted(r.client_ip for r in back) == ["a", 'q"1,2']


def test_jdbc_sink_inserts_each_batch(spark, workdir):
    # The JDBC writer is exercised through the same foreachBatch interface with a
    # file target, since no database is available here.
    calls = []

    def fake_jdbc(batch, batch_id):
        calls.append((batch_id, batch.count()))

    records = [[_pipe(1, "a", "20260328100000")], [_pipe(2, "b", "20260328100001"), _pipe(3, "c", "x")]]
    src_dir = _write_batches(spark, f"{workdir}/in", records)
    rows = windows.pipe_records(file_messages(spark, src_dir + "/*", max_files_per_trigger=1))
    run_to_end(sinks.start_foreach(rows, fake_jdbc, f"{workdir}/ck"))
    assert sum(n for _, n in calls) == 3


def test_console_preview_reads_every_message(spark, workdir):
    src_dir = _write_batches(spark, f"{workdir}/in", [[_pipe(1, "a", "20260328100000")]])
    rows = windows.pipe_records(file_messages(spark, src_dir + "/*"))
    query = run_to_end(sinks.start_console(rows, f"{workdir}/ck", trigger={"availableNow": True}))
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1


def test_follow_table_picks_up_appends_and_restarts_cleanly(spark, sf0001, workdir):
    from dnsgrid.schemas import ODS_COLUMNS
    from dnsgrid.streaming.sources import table_stream
    rows = spark.read.parquet(f"{sf0001}/dns_ods.parquet").select(*ODS_COLUMNS)
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{workdir}/table/a")
    log, ckpt = f"{workdir}/log", f"{workdir}/ck"

    def follow():
        src = table_stream(spark, f"{workdir}/table/*")
        run_to_end(sinks.start_foreach(src, sinks.preview_and_log(log, rows=2), ckpt))

    follow()
    second.write.parquet(f"{workdir}/table/b")
    follow()
    follow()  # nothing new: a restart emits no row again
    logged = sinks.read_batch_log(spark, log)
    assert logged.count() == rows.count()
    assert logged.select("batch_id").distinct().count() == 2


def test_one_file_per_day_per_batch(spark, workdir):
    batches = [[_json(10 * b + i, _record(f"11.0.{b}.{i}", "a.com", f"2026032{7 + i % 2}090000"))
                for i in range(6)] for b in range(3)]
    src_dir = _write_batches(spark, f"{workdir}/in", batches)
    table = f"{workdir}/ods"
    src = file_messages(spark, src_dir + "/*", max_files_per_trigger=1)
    rows = streams.ingest_ods_large_files(spark, workdir, out=table, checkpoint=f"{workdir}/ck", source=src)
    assert rows.count() == 18
    for day in ("27", "28"):
        folder = f"{table}/year=2026/month=03/day={day}"
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(files) == 3


def test_jobs_read_tables_stored_as_folders(spark, sf0001, workdir):
    data = f"{workdir}/folders"
    for name in ("dns_messages", "dns_ods", "geo_ranges"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{data}/{name}.parquet")
    for job in (streams.ingest_ods, streams.stream_ods_to_dwd, streams.stream_pipe_to_csv):
        one_file, folder = job(spark, sf0001), job(spark, data)
        assert folder.count() == one_file.count() > 0 and folder.exceptAll(one_file).isEmpty()
    each = streams.messages(spark, data, max_files_per_trigger=1)
    assert streams.stream_pipe_to_csv(spark, data, source=each, trigger_every="1 second").count() == folder.count()


def test_stream_lookup_works_with_a_large_index(spark, sf0001, workdir):
    from dnsgrid.operators.geo import build_range_index, enrich_client_geo
    from dnsgrid.plans import common
    from dnsgrid.streaming.control import run_to_end
    from dnsgrid.streaming.ingest import start_table_append
    from dnsgrid.streaming.sources import stored_table_path, table_stream
    index = build_range_index(common.ranges(spark, sf0001), broadcast_rows=0)
    rows = enrich_client_geo(table_stream(spark, stored_table_path(spark, sf0001, "dns_ods")), index)
    run_to_end(start_table_append(rows, f"{workdir}/large_index", f"{workdir}/large_index_checkpoint"))
    assert spark.read.parquet(f"{workdir}/large_index").where("country is not null").count() == common.dwd(
        spark, sf0001).where("country is not null").count()


def test_jobs_without_valid_messages_return_no_rows(spark, sf0001, workdir):
    spark.read.parquet(f"{sf0001}/dns_messages.parquet").limit(5).selectExpr(
        "msg_offset", "topic", "kafka_partition", "kafka_ts", "cast('junk' as binary) value").write.parquet(
        f"{workdir}/junk/dns_messages.parquet")
    for job in (streams.stream_parse_preview, streams.stream_upsert_documents, streams.upsert_keyed_ods,
                streams.stream_window_counts, streams.window_top_clients):
        assert job(spark, f"{workdir}/junk").count() == 0

"""Streaming jobs: a stream stopped and resumed from its checkpoint ends
equal to the batch result, and replays change nothing."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brook.plans import events as E
from brook.plans import payments as PAY
from brook.sources.files import file_stream
from brook.sources.tables import (APP_RECORDS_SCHEMA, PAYMENT_UPDATES_SCHEMA,
                                  read_table)
from brook.streaming import jobs
from brook.streaming.sinks import KeyedTable, run_to_end


def _land(src_file, folder, n_files, sort_by, first, last):
    """Write slices [first, last) of `n_files` time-ordered slices of a table
    into `folder`, with rising modification times."""
    t = pq.read_table(src_file).sort_by([(sort_by, "ascending")])
    size = -(-t.num_rows // n_files)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def payments_src(data_root):
    return os.path.join(data_root, "sf0.01", "payment_updates.parquet")


def test_payment_stream_restart_equals_batch(spark, scratch, payments_src,
                                             sf001):
    landing = f"{scratch}/landing"
    out = {k: f"{scratch}/{k}" for k in ("updates", "status", "rejects",
                                         "ckpt")}

    def run():
        src = file_stream(spark, landing, PAYMENT_UPDATES_SCHEMA,
                          files_per_batch=2)
        run_to_end(jobs.payment_updates_stream(
            src, out["updates"], out["status"], out["rejects"], out["ckpt"]))

    _land(payments_src, landing, 8, "received_at", 0, 4)
    run()
    _land(payments_src, landing, 8, "received_at", 4, 8)
    run()
    run()  # nothing new: must change nothing
    status = KeyedTable(spark, out["status"], ["payment_id"],
                        jobs.STATUS_SCHEMA).read()
    batch = PAY.payment_status_table(spark, sf001)
    cols = batch.columns
    assert _sorted(status, cols) == _sorted(batch, cols)
    stored = jobs.updates_table(spark, out["updates"]).read()
    assert stored.count() == PAY.payment_landing_ingest(spark, sf001).count()
    rejects = jobs.rejects_table(spark, out["rejects"]).read()
    landed = PAY.payment_quarantine(spark, sf001)
    text = lambda df: sorted(map(str, df.select(landed.columns).collect()))
    assert text(rejects) == text(landed)


def test_ingest_stream_restart_equals_batch(spark, scratch, data_root, sf001):
    src_file = os.path.join(data_root, "sf0.01", "app_records.parquet")
    landing = f"{scratch}/landing"
    table, quarantine, ckpt = (f"{scratch}/events", f"{scratch}/quarantine",
                               f"{scratch}/ckpt")

    def run():
        src = file_stream(spark, landing, APP_RECORDS_SCHEMA,
                          files_per_batch=3)
        run_to_end(jobs.ingest_app_events_stream(src, table, quarantine, ckpt))

    _land(src_file, landing, 6, "timestamp", 0, 3)
    run()
    _land(src_file, landing, 6, "timestamp", 3, 6)
    run()
    ev_table = jobs.event_table(spark, table)
    got = ev_table.read()
    want = E.ingest_app_events(spark, sf001)
    assert _sorted(got, ["event_id", "offset", "partition"]) == _sorted(
        want, ["event_id", "offset", "partition"])
    q = jobs.quarantine_table(spark, quarantine).read()
    assert q.count() == E.quarantine_app_records(spark, sf001).count()

    # Hourly metrics kept up to date from the event table, as a stream.
    ev_stream = spark.readStream.schema(jobs.EVENT_TABLE_SCHEMA).parquet(table)
    run_to_end(jobs.hourly_metrics_stream(ev_stream, ev_table,
                                          f"{scratch}/hourly",
                                          f"{scratch}/hourly_ckpt"))
    hourly = KeyedTable(spark, f"{scratch}/hourly",
                        ["window_start", "event_type"],
                        jobs.HOURLY_SCHEMA).read()
    from brook.plans.metrics import hourly_event_metrics
    want_h = hourly_event_metrics(spark, sf001)
    assert _sorted(hourly, want_h.columns) == _sorted(want_h, want_h.columns)


def test_archive_restart_keeps_each_record_once(spark, scratch, data_root):
    src_file = os.path.join(data_root, "sf0.01", "app_records.parquet")
    landing, archive, ckpt = (f"{scratch}/landing", f"{scratch}/archive",
                              f"{scratch}/ckpt")

    def run():
        src = file_stream(spark, landing, APP_RECORDS_SCHEMA,
                          files_per_batch=2)
        run_to_end(jobs.archive_records_stream(src, archive, ckpt))

    _land(src_file, landing, 4, "timestamp", 0, 2)
    run()
    _land(src_file, landing, 4, "timestamp", 2, 4)
    run()
    got = jobs.archived_records(spark, archive).drop("record_date")
    raw = spark.read.schema(APP_RECORDS_SCHEMA).parquet(src_file).dropDuplicates(
        ["topic", "partition", "offset"]).select(*got.columns)
    text = lambda df: sorted(map(str, df.collect()))
    assert text(got) == text(raw)


def test_payment_file_stream_delivers_exact_rows(spark, sf001):
    from brook.plans.streams import payment_file_stream

    got = payment_file_stream(spark, sf001)
    want = read_table(spark, sf001, "payment_updates")
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_dedup_stream_with_bounded_state_equals_batch(spark, scratch,
                                                      data_root, sf001):
    src_file = os.path.join(data_root, "sf0.01", "app_records.parquet")
    landing = f"{scratch}/landing"
    _land(src_file, landing, 5, "timestamp", 0, 5)
    src = file_stream(spark, landing, APP_RECORDS_SCHEMA, files_per_batch=1)
    run_to_end(jobs.deduplicate_stream(src, f"{scratch}/out",
                                       f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/out")
    want = E.deduplicate_events(spark, sf001)
    cols = ["event_id", "partition", "offset"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_checkout_payment_stream_join_equals_batch(spark, scratch, sf001):
    from brook.plans import matching as MT

    ev = E.ingest_app_events(spark, sf001)
    chk = MT.checkouts(ev)
    created = MT.created_payments(PAY.payment_landing_ingest(spark, sf001))
    # Land both sides as time-ordered files and join them as streams.
    for name, df, t in (("chk", chk, "checkout_time"),
                        ("pay", created, "payment_time")):
        day = F.dayofmonth(t)
        for i, (lo, hi) in enumerate([(0, 4), (4, 8), (8, 12), (12, 32)]):
            out = f"{scratch}/{name}/slice{i}"
            df.where((day >= lo) & (day < hi)).coalesce(1).write.parquet(out)
            for f in os.listdir(out):
                os.utime(os.path.join(out, f),
                         (1_700_000_000 + i, 1_700_000_000 + i))
    c_s = spark.readStream.schema(chk.schema).option(
        "maxFilesPerTrigger", 1).parquet(f"{scratch}/chk/*")
    p_s = spark.readStream.schema(created.schema).option(
        "maxFilesPerTrigger", 1).parquet(f"{scratch}/pay/*")
    run_to_end(jobs.checkout_payment_match_stream(
        c_s, p_s, f"{scratch}/out", f"{scratch}/ckpt", delay="1 day"))
    got = spark.read.parquet(f"{scratch}/out")
    want = MT.pair_checkouts(chk, created)
    cols = ["event_id", "payment_id"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_watermark_drops_late_rows(spark, scratch):
    import datetime as dt

    from pyspark.sql import Row

    # Made-up events of one type: one arrives long after the watermark.
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    batches = [[(1, 5), (2, 50)], [(3, 60), (4, 45)], [(5, 150)], [(6, 155)],
               [(7, 20)]]
    landing = f"{scratch}/landing"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(
            [Row(event_id=str(e), event_type="login",
                 event_time=base + dt.timedelta(minutes=m)) for e, m in rows])
        path = f"{landing}/b{i}"
        df.coalesce(1).write.parquet(path)
    schema = "event_id string, event_type string, event_time timestamp"
    src = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    late = jobs.LateRows()
    spark.streams.addListener(late)
    q = jobs.windowed_counts_stream(src, f"{scratch}/out", f"{scratch}/ckpt",
                                    delay="10 minutes")
    run_to_end(q)
    assert late.dropped(q) == 1
    spark.streams.removeListener(late)
    got = {r["window_start"].astimezone(dt.timezone.utc).hour: r["n_events"]
           for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {0: 3, 1: 1}


def test_user_profile_merge_stream_equals_batch(spark, scratch, data_root,
                                                sf001):
    from brook.plans.users import user_profile_merge

    src_file = os.path.join(data_root, "sf0.01", "profile_changes.parquet")
    landing = f"{scratch}/landing"
    from brook.sources.tables import PROFILE_CHANGES_SCHEMA

    def run():
        src = file_stream(spark, landing, PROFILE_CHANGES_SCHEMA,
                          files_per_batch=2)
        run_to_end(jobs.user_profile_merge_stream(
            src, read_table(spark, sf001, "app_users"), f"{scratch}/log",
            f"{scratch}/users", f"{scratch}/ckpt"))

    _land(src_file, landing, 6, "lsn", 0, 3)
    run()
    _land(src_file, landing, 6, "lsn", 3, 6)
    run()
    got = jobs.current_users(spark, read_table(spark, sf001, "app_users"),
                             f"{scratch}/users")
    want = user_profile_merge(spark, sf001)
    assert _sorted(got, want.columns) == _sorted(want, want.columns)


def test_spend_alerts_stream_equals_batch(spark, scratch, payments_src,
                                          sf001):
    from brook.plans.matching import spend_alerts

    landing = f"{scratch}/landing"
    fx = read_table(spark, sf001, "fx_rates")

    def run():
        src = file_stream(spark, landing, PAYMENT_UPDATES_SCHEMA,
                          files_per_batch=3)
        run_to_end(jobs.spend_alerts_stream(src, fx, f"{scratch}/store",
                                            f"{scratch}/alerts",
                                            f"{scratch}/ckpt"))

    # Land the files newest first: the result must not depend on order.
    _land(payments_src, landing, 6, "received_at", 3, 6)
    run()
    _land(payments_src, landing, 6, "received_at", 0, 3)
    run()
    got = KeyedTable(spark, f"{scratch}/alerts", ["user_id"],
                     jobs.ALERTS_SCHEMA).read()
    want = spend_alerts(spark, sf001)
    cols = ["user_id", "payment_id", "n_payments"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_erasure_follows_the_change_log(spark, scratch, sf001):
    from brook.plans.users import erase_users, erased_user_ids, gdpr_user_erasure

    changes = read_table(spark, sf001, "profile_changes")
    events = E.load_valid_events(spark, sf001).withColumn("event_date", F.to_date("event_time"))
    table = jobs.event_table(spark, f"{scratch}/events")
    table.append(events, 0)
    erased = table.rewrite(f"{scratch}/erased", lambda rows: erase_users(rows, changes))
    want = gdpr_user_erasure(spark, sf001)
    assert _sorted(erased.read(), ["event_id"]) == _sorted(want, ["event_id"])
    # Someone who signs up again is a user like any other from then on.
    back = events.join(erased_user_ids(changes), "user_id", "left_semi").first()["user_id"]
    again = changes.where(F.col("user_id") == back).limit(1).withColumns({
        "lsn": F.lit(1 << 40), "op": F.lit("c")})
    erased.append(events.where(F.col("user_id") == back), 1)
    for log, count in ((changes, 0), (changes.unionByName(again), 1)):
        rows = erase_users(erased.read(), log).where(F.col("user_id") == back)
        assert (rows.count() > 0) == bool(count)


def test_chargeback_attach_stream_equals_batch(spark, scratch, data_root,
                                               sf001):
    from brook.plans.payments import late_chargeback_attach
    from brook.sources.tables import CHARGEBACKS_SCHEMA

    src_file = os.path.join(data_root, "sf0.01", "chargebacks.parquet")
    landing = f"{scratch}/landing"
    status = PAY.payment_status_table(spark, sf001)

    def run():
        src = file_stream(spark, landing, CHARGEBACKS_SCHEMA,
                          files_per_batch=1)
        run_to_end(jobs.chargeback_attach_stream(
            src, status, f"{scratch}/store", f"{scratch}/disputes",
            f"{scratch}/ckpt"))

    _land(src_file, landing, 3, "reported_at", 0, 2)
    run()
    _land(src_file, landing, 3, "reported_at", 2, 3)
    run()
    got = jobs.disputes_table(spark, status, f"{scratch}/disputes")
    want = late_chargeback_attach(spark, sf001)
    assert _sorted(got, want.columns) == _sorted(want, want.columns)


def test_republish_stream_once_per_event(spark, scratch, data_root, sf001):
    from brook.plans.topics import enriched_event_republish

    ev = E.ingest_app_events(spark, sf001)
    ev.write.parquet(f"{scratch}/events")
    src = spark.readStream.schema(ev.schema).option(
        "maxFilesPerTrigger", 2).parquet(f"{scratch}/events")
    users = read_table(spark, sf001, "app_users")
    products = read_table(spark, sf001, "products")
    for _ in range(2):  # the second run replays nothing
        run_to_end(jobs.republish_stream(src, users, products,
                                         f"{scratch}/out", f"{scratch}/ckpt"))
    got = jobs.messages_table(spark, f"{scratch}/out").read()
    want = enriched_event_republish(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_keyed_table_counts_a_repeated_batch_once(spark, scratch):
    schema = "k int, v string"
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    table = KeyedTable(spark, f"{scratch}/t", ["k"], schema)
    assert rows(table.read()) == []
    frame = lambda *data: spark.createDataFrame(list(data), schema)
    table.append(frame((1, "a"), (2, "b"), (None, "n")), 0)
    # A batch that died halfway has left a part of its rows, and runs again.
    table.append(frame((2, "b2")), 1)
    table.append(frame((2, "b2"), (3, "c")), 1)
    want = [(1, "a"), (2, "b2"), (3, "c")]
    assert rows(table.read(F.col("k").isNotNull())) == want
    assert table.read().count() == 4
    short = table.rewrite(f"{scratch}/short", lambda df: df.where("k <> 3"))
    assert rows(short.read()) == want[:2]
    short.append(frame((1, "a3")), 2)
    assert rows(short.read()) == [(1, "a3"), (2, "b2")]


def test_keyed_table_looks_only_where_rows_lie(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], "k int, user bigint", lookup="user")
    for batch in range(2):
        table.append(spark.range(1000).selectExpr("cast(id as int) k", "id % 100 as user"), batch)
    # The column has another type here, which must not lead to another folder.
    found = table.find(spark.createDataFrame([(7,)], "user int"))
    assert sorted(r["k"] for r in found.collect()) == list(range(7, 1000, 100))
    read = {os.path.dirname(f) for f in found.inputFiles()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(read) > 10 and "PartitionFilters: [" in plan and "bucket" in plan.split(
        "PartitionFilters: [")[1].split("]")[0]


def test_late_and_repeated_events_in_append_mode(spark, scratch):
    import datetime as dt

    from brook.streaming import operators as O
    from brook.streaming.sinks import file_sink

    # Made-up sequence, one file per micro-batch: on time, a redelivery, an
    # event on a window boundary, one out of order within the delay, a row
    # closing the first windows, a spacer, and one too late.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    batches = [[(1, 5, 1), (2, 50, 2)], [(2, 50, 2), (3, 60, 4), (4, 45, 8)],
               [(5, 150, 16)], [(6, 155, 32)], [(7, 20, 64)]]
    schema = "event_id bigint, ts timestamp, value double"
    for i, rows in enumerate(batches):
        out = f"{scratch}/landing/b{i}"
        spark.createDataFrame(
            [(e, base + dt.timedelta(minutes=m), float(v)) for e, m, v in rows],
            schema).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (1_700_000_000 + i,) * 2)

    def run(name, dedup):
        src = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", 1).parquet(f"{scratch}/landing/*")
        src = O.allow_lateness(src, "ts", "10 minutes")
        if dedup:
            src = O.deduplicate(src, ["event_id"], "ts")
        agg = O.tumbling(src, "ts", "1 hour", [],
                         {"n": F.count(F.lit(1)), "v": F.sum("value")})
        q = file_sink(agg, f"{scratch}/{name}", f"{scratch}/{name}_ckpt")
        run_to_end(q)
        return {r["window_start"].astimezone(dt.timezone.utc).hour:
                (r["n"], r["v"])
                for r in spark.read.parquet(f"{scratch}/{name}").collect()}

    assert run("plain", False) == {0: (4, 13.0), 1: (1, 4.0)}
    assert run("dedup", True) == {0: (3, 11.0), 1: (1, 4.0)}


def test_interval_left_join_stream_equals_batch(spark, scratch, sf001):
    import datetime as dt

    from brook.plans import shared_events as SE
    from brook.streaming import operators as O
    from brook.streaming.sinks import file_sink

    clicks, buys = SE._clicks_and_purchases(spark, sf001)
    # One made-up flush row per side, far after the data, so the watermark
    # passes every real click and its unmatched rows are emitted.
    far = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    clicks = clicks.unionByName(spark.createDataFrame(
        [(-1, -1, far)], clicks.schema))
    buys = buys.unionByName(spark.createDataFrame(
        [(-2, -2, far, 0.0)], buys.schema))
    for name, df, t in (("clicks", clicks, "click_ts"),
                        ("buys", buys, "purchase_ts")):
        day = F.dayofmonth(t) + F.when(F.year(t) > 2024, F.lit(100))\
            .otherwise(F.lit(0))
        for i, (lo, hi) in enumerate([(0, 11), (11, 21), (21, 32),
                                      (100, 200)]):
            out = f"{scratch}/{name}/slice{i}"
            df.where((day >= lo) & (day < hi)).coalesce(1).write.parquet(out)
            for f in os.listdir(out):
                os.utime(os.path.join(out, f), (1_700_000_000 + i,) * 2)
    c_s = spark.readStream.schema(clicks.schema).option(
        "maxFilesPerTrigger", 1).parquet(f"{scratch}/clicks/*")
    b_s = spark.readStream.schema(buys.schema).option(
        "maxFilesPerTrigger", 1).parquet(f"{scratch}/buys/*")
    j = O.interval_join_stream(c_s, b_s, ["user_id"], "click_ts",
                               "purchase_ts", "1 hour", "1 day",
                               how="leftOuter")
    run_to_end(file_sink(j, f"{scratch}/out", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/out").where(F.col("click_id") >= 0)
    want = SE.clicks_with_purchase(spark, sf001)
    cols = ["click_id", "purchase_id"]
    assert _sorted(got, cols) == _sorted(want, cols)
    assert got.where(F.col("purchase_id").isNull()).count() == want.where(
        F.col("purchase_id").isNull()).count()


def test_earlier_delivery_in_a_later_batch_takes_the_place(spark, scratch):
    schema = "k int, at int, v string, day int"
    table = KeyedTable(spark, f"{scratch}/t", ["k"], schema, ["at"], part="day")
    for b, rows in enumerate([[(1, 20, "later", 1), (2, 5, "only", 2)],
                              [(1, 3, "first", 1), (1, 4, "second", 1)],
                              [(1, 9, "third", 1)]]):
        table.append(spark.createDataFrame(rows, schema), b)
    assert sorted(tuple(r) for r in table.read().collect()) == [
        (1, 3, "first", 1), (2, 5, "only", 2)]
    assert [tuple(r) for r in table.read(F.col("day") == 2).collect()] == [(2, 5, "only", 2)]


def test_threshold_crossing_does_not_depend_on_file_order(spark, scratch,
                                                          sf001):
    from brook.plans import shared_events as SE

    events = read_table(spark, sf001, "events")
    events.repartition(4, "event_id").write.parquet(f"{scratch}/events.parquet")
    got = SE.first_purchase_over_500(spark, scratch, files_per_batch=1)
    want = SE.first_purchase_over_500(spark, sf001)
    assert want.count() > 100
    assert _sorted(got, ["user_id"]) == _sorted(want, ["user_id"])

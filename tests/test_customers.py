"""The export of a user's records."""

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from brook.plans import customers, events, payments
from brook.plans.users import distinct_changes
from brook.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_holds_every_record_once(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = customers.user_data_export(spark, folder)
    found = collections.defaultdict(list)
    for row in rows.collect():
        found[row["source"]].append((row["user_id"], json.loads(row["record"])))
    valid = payments.load_valid_updates(spark, folder)
    owner = {r["payment_id"]: r["user_id"] for r in payments.current_status(valid).collect()}
    own = lambda r: r["user_id"]
    of_payment = lambda r: owner.get(r["payment_id"])
    for source, table, user in [
            ("profile", read_table(spark, folder, "app_users"), own),
            ("change", distinct_changes(read_table(spark, folder, "profile_changes")), own),
            ("event", events.load_valid_events(spark, folder), own),
            ("payment", valid, of_payment),
            ("chargeback", read_table(spark, folder, "chargebacks"), of_payment)]:
        # What the record says, read back with the table's own types.
        decoded = spark.createDataFrame(
            [(who, json.dumps(record)) for who, record in found[source]],
            "who long, record string").select(
            "who", F.from_json("record", table.schema).alias("r")).select("who", "r.*")
        want = sorted(str((user(r), *r)) for r in table.collect() if user(r) is not None)
        assert want and sorted(str(tuple(r)) for r in decoded.collect()) == want
        assert set(found[source][0][1]) == set(table.columns)


def test_export_is_in_order_of_users(spark, sf001):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # so little data would else make one file
    try:
        rows = customers.user_data_export(spark, sf001)
    finally:
        spark.conf.set(merge, "true")
    spans = rows.groupBy(F.input_file_name()).agg(F.min("user_id"), F.max("user_id")).collect()
    spans = sorted(tuple(r)[1:] for r in spans)
    assert len(spans) > 1 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))

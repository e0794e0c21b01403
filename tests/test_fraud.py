"""Held-out quality of the chargeback model."""

import os

from brook.plans import fraud


def _auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_held_out_auc(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    rows = [(r["score"], r["label"])
            for r in fraud.fraud_model_train(spark, d).collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in rows)
    assert len({s for s, _ in rows}) > 1
    if sum(y for _, y in rows) >= 20:
        assert _auc(rows) >= 0.65


def test_streamed_scores_equal_batch_scores(spark, sf001, scratch):
    from brook.plans.matching import checkout_payment_pairs
    from brook.sources.files import file_stream
    from brook.sources.tables import PAYMENT_UPDATES_SCHEMA, read_table
    from brook.streaming import jobs
    from brook.streaming.sinks import KeyedTable, run_to_end

    model_dir = f"{scratch}/model"
    fraud.train(fraud.capture_features(spark, sf001).checkpoint(), model_dir)
    src = file_stream(spark, os.path.join(sf001, "payment_updates.parquet"),
                      PAYMENT_UPDATES_SCHEMA)
    run_to_end(jobs.fraud_scoring_stream_job(
        src, read_table(spark, sf001, "fx_rates"),
        checkout_payment_pairs(spark, sf001), model_dir,
        f"{scratch}/scores", f"{scratch}/alerts", f"{scratch}/ckpt"))
    got = {r["payment_id"]: (r["score"], r["flagged"]) for r in KeyedTable(
        spark, f"{scratch}/scores", ["payment_id"], jobs.SCORES_SCHEMA)
        .read().collect()}
    want = {r["payment_id"]: (r["score"], r["flagged"]) for r in
            fraud.score_captures(spark, sf001, model_dir).collect()}
    assert got.keys() == want.keys()
    for k, (s, f) in want.items():
        assert abs(got[k][0] - s) < 1e-9 and got[k][1] == f
    alerts = KeyedTable(spark, f"{scratch}/alerts", ["payment_id"],
                        jobs.FRAUD_ALERTS_SCHEMA).read().collect()
    assert sorted(a["payment_id"] for a in alerts) == sorted(
        k for k, (_, flagged) in want.items() if flagged)
    assert all(a["score"] >= a["threshold"] for a in alerts)


def test_first_scoring_decodes_the_topic_once(spark, sf001, scratch, monkeypatch):
    from brook.plans import streams

    calls = []
    pairs = fraud.checkout_payment_pairs
    for module in (fraud, streams):
        monkeypatch.setattr(module, "checkout_payment_pairs",
                            lambda *given: calls.append(given) or pairs(*given))
    os.symlink(sf001, f"{scratch}/tables")  # no model is saved for these yet
    assert streams.fraud_alert_table(spark, f"{scratch}/tables").count()
    assert len(calls) == 1

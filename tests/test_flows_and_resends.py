"""Station flows and messages to send again, on small rows made up for the tests."""

from __future__ import annotations

from spokes.operators.audit import undelivered_messages
from spokes.operators.flows import station_flows


def test_flows_keep_direction_and_exact_names(spark):
    trips = spark.createDataFrame(
        [("A", "B", "member", 60), ("A", "B", "casual", 180), ("A", "B", None, 120), ("B", "A", "member", 60), ("A", "A", "member", 600),
         ("A", "b", "member", 60), ("A", None, "member", 60), (None, "A", "member", 60), ("A", "B", "member", 0), ("A", "B", "member", None)],
        "start_station_name string, end_station_name string, member_type string, trip_duration_seconds long")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in station_flows(trips).collect()}
    assert found == {("A", "B"): (3, 1, 1, 2.0, 0.6, 1), ("B", "A"): (1, 1, 0, 1.0, 1.0, 3),
                     ("A", "A"): (1, 1, 0, 10.0, 0.2, 1), ("A", "b"): (1, 1, 0, 1.0, 0.2, 0)}


def test_only_messages_never_delivered_are_sent_again(spark):
    outbox = spark.createDataFrame([("new", 95, "{}"), ("failed", 400, "{}"), ("done", 500, "{}"), ("tie", 400, "{}")],
                                   "item_id string, itemAge long, message string")
    tries = spark.createDataFrame(
        [(1, "done", "2025-07-01", 200, "ok"), (2, "done", "2025-07-02", 500, "late failure"), (3, "failed", "2025-07-03", 204, None),
         (4, "failed", "2025-07-01", 500, "earlier"), (5, "tie", "2025-07-01", 429, "a"), (6, "tie", "2025-07-01", 503, ""), (7, "gone", "2025-07-01", 500, "x")],
        "delivery_id long, item_id string, sent_at string, status_code int, body string")
    assert [tuple(r) for r in undelivered_messages(outbox, tries).collect()] == [
        ("failed", 400, 2, 204, None, "{}"), ("tie", 400, 2, 503, "", "{}"), ("new", 95, 0, None, None, "{}")]

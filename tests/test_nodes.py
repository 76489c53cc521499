"""Typed node table from text records."""

import datetime

from edgeloom.sources.nodes import load_node_table, quarantined_records

SCHEMA = "node_id string, name string, kind string, group_code string, joined string, note string"

# Made-up node records: padded and bad ids, mixed case, three date forms.
RECORDS = [
    (" 42\t", "  ANN LEE ", " Person", "G-000000001", "2026-03-17", "n1"),
    ("42", "Ann Lee", "person", "g-000000001", "2026-03-17", "n1"),
    ("7", "", "BOT ", "", "17/03/2026", None),
    ("8", "Zoë", "org", " g-000000002 ", "2026-03-17T23:59:59Z", "x"),
    ("9", None, None, None, "2026-02-30", None),
    ("n/a", "x", "hub", "g-1", "2026-01-01", None),
    ("", "y", "hub", "g-1", "2026-01-01", None),
    (None, "z", "hub", "g-1", "2026-01-01", None),
    ("id-123", "w", "hub", "g-1", "2026-01-01", None),
    ("99999999999999999999", "big", "hub", "g-1", "2026-01-01", None),
]


def test_node_table(spark):
    records = spark.createDataFrame(RECORDS, SCHEMA)
    rows = {r.node_id: r for r in load_node_table(records).collect()}
    assert set(rows) == {42, 7, 8, 9}
    assert rows[42].records == 2 and rows[42].kind == "person" and rows[42].group_code == "g-000000001"
    assert rows[42].name in ("ANN LEE", "Ann Lee")
    assert rows[7].name is None and rows[7].kind == "bot" and rows[7].group_code is None
    assert rows[7].joined_on == datetime.date(2026, 3, 17)
    assert rows[8].joined_on == datetime.date(2026, 3, 17) and rows[8].group_code == "g-000000002"
    assert rows[9].joined_on is None
    assert quarantined_records(records).count() == 5

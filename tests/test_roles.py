"""Roles of addresses in a made-up network of broadcasters, listeners and peers."""

from __future__ import annotations

from datetime import timedelta

from helpers import utc
from mailnet.operators.network import weighted_network
from mailnet.operators.roles import role_clusters


def test_broadcasters_and_listeners_get_their_roles(spark):
    start, rows = utc(2001, 3, 5, 9), []
    staff = [f"staff{k}" for k in range(40)]
    for b in range(4):  # each writes to everyone ten times, and nobody writes back
        rows += [(f"news{b}", s, start + timedelta(days=day, minutes=b)) for day in range(10) for s in staff]
    for k in range(0, 20, 2):  # half of the staff mostly write to each other
        rows += [(a, b, start + timedelta(hours=hour)) for hour in range(0, 600, 3) for a, b in (staff[k : k + 2], staff[k : k + 2][::-1])]
    sent = spark.createDataFrame(rows, "src string, dst string, sent_at timestamp")
    role = {r["node"]: r["role"] for r in role_clusters(sent, weighted_network(sent), k=3).collect()}
    assert len(role) == 44 and {role[f"news{b}"] for b in range(4)} == {"broadcaster"}
    assert {role[s] for s in staff[20:]} == {"listener"}
    assert not {role[s] for s in staff[:20]} & {"broadcaster", "listener"}

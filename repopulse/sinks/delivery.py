"""Deliver result payloads to their endpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from repopulse.config import RESULT_ENDPOINTS

Send = Callable[[str, str], None]


def deliver(payloads: DataFrame, send: Send) -> None:
    """Call ``send(endpoint, payload)`` for every (name, payload) row, on the executors.

    A retried task sends the same payloads again (at-least-once delivery); receivers keep
    the latest post per endpoint, so a repeat is harmless.
    """
    endpoints = dict(RESULT_ENDPOINTS)

    def post(rows) -> None:
        for row in rows:
            send(endpoints.get(row["name"], row["name"]), row["payload"])

    payloads.select("name", "payload").foreachPartition(post)

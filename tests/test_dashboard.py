"""Dashboard lookups, summary, payloads and snapshot serving."""

import json
import os
import tempfile
import uuid

import pytest

from repopulse.plans import replay, words


def _tuples(payload, names):
    body = json.loads(payload)
    lengths = {len(body[n]) for n in names + ["time"]}
    assert len(lengths) == 1, "lists must be aligned"
    return body, sorted(zip(*[body[n] for n in names]), key=str)


def test_every_batch_is_delivered(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    posted = tempfile.mkdtemp(prefix="posted-")

    def send(endpoint, payload):
        # Records each delivery as a file; runs on the executors.
        with open(os.path.join(posted, uuid.uuid4().hex), "w") as out:
            out.write(json.dumps([endpoint, json.loads(payload)]))

    sizes = {(r["batch_id"], r["name"]): r["entries"]
             for r in replay.publish_batches(spark, data_dir, send).collect()}
    sent = [json.load(open(os.path.join(posted, f))) for f in os.listdir(posted)]
    pushed = [p for endpoint, p in sent if endpoint == "updateData_pushCount"]
    assert len({p["time"][0] for p in pushed}) == len(pushed) == len({b for b, _ in sizes})
    assert sorted(len(p["Language"]) for p in pushed) == sorted(
        n for (_, name), n in sizes.items() if name == "pushCount")
    assert {endpoint for endpoint, _ in sent} == {
        "updateData_languageCount", "updateData_pushCount", "updateData_starCount",
        "updateData_wordCount"}

"""Repaired feed records against reading each line piece by piece."""

import datetime as dt
import re

import pytest

from repopulse.plans.jobs import feed_repair_job
from repopulse.sources.feed_repair import repaired_records, repaired_sightings
from repopulse.sources.tables import feed_lines

NAME = re.compile(r"[^/\s]+/[^/\s]+")


def pushed(text):
    try:
        return str(dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")) if len(text) == 20 else None
    except ValueError:
        return None


def whole(record):
    fields = record.removesuffix("\r").split("\t")
    return len(fields) >= 5 and (fields[-1] == "None" or pushed(fields[-1]) is not None)


def plain_records(line):
    """[(first piece, record)] and [(piece number, stray piece)] of a line."""
    records, strays = [], []
    for number, piece in enumerate(line.removesuffix("\n").split("\n")):
        fields = piece.removesuffix("\r").split("\t")
        if len(fields) > 1 and NAME.fullmatch(fields[1]):
            records.append([number, piece])
        elif records and not whole(records[-1][1]):
            records[-1][1] += "\n" + piece
        elif piece:
            strays.append((number, piece))
    return records, strays


def plain_row(record):
    fields, complete = record.removesuffix("\r").split("\t"), whole(record)
    stars = re.sub(r"^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$", "", fields[2]) if len(fields) > 2 else ""
    if len(fields) < 4 or not re.fullmatch(r"[+-]?[0-9]+", stars) or abs(int(stars)) >= 2**63:
        return None
    text = "\t".join(fields[3:len(fields) - complete])
    return (*fields[:2], int(stars), None if text == "None" else text,
            pushed(fields[-1]) if complete else None)


def as_text(sightings):
    return sightings.withColumn("pushed_at", sightings["pushed_at"].cast("string")).collect()


def check(lines, rows, rejected):
    want, strays = {}, {}
    for seq, line in lines:
        records, left = plain_records(line)
        want |= {(seq, number): plain_row(record) for number, record in records}
        strays |= {(seq, number): piece for number, piece in left}
    got = {(r["line_seq"], r["record_no"]): (r["language"], r["repository"], r["stars"],
                                             r["description"], r["pushed_at"]) for r in rows}
    assert got == {k: row for k, row in want.items() if row}
    assert {(r["line_seq"], r["record_no"]): r["record"] for r in rejected
            if r["reason"] == "stray"} == strays
    assert {(r["line_seq"], r["record_no"]) for r in rejected if r["reason"] != "stray"} == {
        k for k, row in want.items() if not row}


def test_cut_records(spark):
    # Feed lines made up for the test.
    time = "2026-03-02T00:00:00Z"
    texts = [f"C\ta/b\t1\tone\ttwo\t{time}", f"C\ta/b\t1\tone\ntwo\n\nthree\t{time}\r\nC\tc/d\t2\tx\tNone",
             "C\ta/b\t1\tno time", "C\ta/b\t1\tno time\nstill the same\n", "stray\nC\ta/b\t2\tNone\tNone",
             f"C\ta/b\t3\tx\t{time}\nstray\n\nstray too\t{time}", "", "\n", "C\ta/b", "C\ta/b\tmany\tx\tNone",
             "C\ta/b/c\t1\tx\tNone", "C\ta/b\t1\tNone", "C\ta/b\nx\tNone\ny\tNone\nz\tNone\nstray\tNone",
             "C\ta/b\t5 \tx\t2026-02-30T00:00:00Z", "C\ta/b\t5\ttext\r\nmore\r"]
    lines = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), t) for i, t in enumerate(texts)],
                                  "line_seq bigint, received_at timestamp, line string")
    records = repaired_records(lines)
    check(enumerate(texts), as_text(repaired_sightings(records)),
          records.where("reason IS NOT NULL").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_feed(spark, data_root, folder):
    lines = feed_lines(spark, f"{data_root}/{folder}")
    check([(r["line_seq"], r["line"]) for r in lines.collect()],
          as_text(feed_repair_job(spark, f"{data_root}/{folder}")),
          repaired_records(lines).where("reason IS NOT NULL").collect())

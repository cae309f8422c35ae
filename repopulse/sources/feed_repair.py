"""Feed records put back together where tabs and line breaks in descriptions cut them.

The feed escapes nothing, so a description with a tab adds a field to its record and one with a
line break splits it. A record is known by its second field, the repository's ``owner/name``, and
is complete once a last field says when it was pushed. Each line is repaired on its own, without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.config import MISSING_TEXT
from repopulse.functions.text import usable_description
from repopulse.functions.time import batch_of, parse_utc
from repopulse.sources.feed import ISO_Z, reason_of, stars_text

STRAY = "stray"
_NAME = r"^[^/\s\p{Z}]+/[^/\s\p{Z}]+$"
#: Fields of a complete record at least.
_WHOLE = 5


def _without_return(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _pushed(field: Column) -> Column:
    return F.when(field.rlike(ISO_Z), parse_utc(field))


def _parts(lines: DataFrame) -> DataFrame:
    """Each record's pieces of its line, ``own``, and the pieces before a line's first record."""
    line = F.regexp_replace("line", r"\n\z", "")
    pieces = lines.select("line_seq", "received_at", F.split(line, "\n", -1).alias("pieces"))
    begins = F.filter(F.transform("pieces", lambda p, i: F.when(F.coalesce(F.get(F.split(
        _without_return(p), "\t", -1), F.lit(1)).rlike(_NAME), F.lit(False)), i)),
        lambda i: i.isNotNull())
    return (pieces.withColumn("begins", F.array_distinct(F.concat(F.array(F.lit(0)), begins)))
            .withColumn("_first", F.get(begins, F.lit(0)))
            .select("*", F.posexplode("begins").alias("_k", "record_no"))
            .withColumn("begun", F.coalesce(F.col("record_no") >= F.col("_first"), F.lit(False)))
            .withColumn("own", F.slice("pieces", F.col("record_no") + 1, F.coalesce(F.get(
                "begins", F.col("_k") + 1), F.size("pieces")) - F.col("record_no")))
            .select("line_seq", "received_at", "record_no", "begun", "own"))


def repaired_records(lines: DataFrame) -> DataFrame:
    """(line_seq, received_at, record_no, record, whole, reason): every record and stray piece.

    ``whole`` says whether the record has its push field; ``reason`` is null for readable ones.
    What follows a whole record without beginning another, or comes before the first, is stray.
    """
    def ends(piece: Column, k: Column) -> Column:
        fields = F.split(_without_return(piece), "\t", -1)
        last = F.element_at(fields, -1)
        return ((F.size(fields) > 1) | (k == 0)) & ((last == MISSING_TEXT) | _pushed(last).isNotNull())

    upto = lambda k: F.array_join(F.slice("own", F.lit(1), k + 1), "\n")
    # Each such piece but the first adds a field, so one of the first five has enough before it.
    places = F.slice(F.filter(F.transform("own", lambda p, k: F.when(ends(p, k), k)),
                              lambda k: k.isNotNull()), 1, _WHOLE)
    cut = (_parts(lines).withColumn("_places", places)
           .withColumn("_end", F.when(F.col("begun"), F.get(F.filter(
               "_places", lambda k: F.size(F.split(upto(k), "\t", -1)) >= _WHOLE), F.lit(0))))
           .withColumn("whole", F.col("_end").isNotNull()))
    size = F.size("own")
    record = _without_return(upto(F.coalesce("_end", size - 1)))
    fields = F.split("record", "\t", -1)
    records = cut.where("begun").select(
        "line_seq", "received_at", "record_no", record.alias("record"), "whole").withColumn(
        "reason", reason_of(fields, stars_text(fields)))
    rest = F.when(F.col("begun"), F.coalesce(F.col("_end") + 1, size)).otherwise(0)
    strays = (cut.select("line_seq", "received_at", "record_no", "own", rest.alias("rest"))
              .select("line_seq", "received_at", "record_no", "rest", F.posexplode(F.slice(
                  "own", F.col("rest") + 1, F.size("own"))).alias("k", "record"))
              .where("record != ''")
              .select("line_seq", "received_at", (F.col("record_no") + F.col("rest") + F.col("k"))
                      .alias("record_no"), "record", F.lit(False).alias("whole"),
                      F.lit(STRAY).alias("reason")))
    return records.unionByName(strays)


def repaired_sightings(records: DataFrame) -> DataFrame:
    """The readable ones of ``repaired_records`` as sightings, with descriptions in full."""
    fields = F.split("record", "\t", -1)
    text = F.slice("f", F.lit(4), F.size("f") - 3 - F.col("whole").cast("int"))
    return records.where("reason IS NULL").withColumn("f", fields).select(
        "line_seq", F.col("record_no").cast("int").alias("record_no"), "received_at",
        batch_of("received_at").alias("batch_id"), F.get("f", F.lit(0)).alias("language"),
        F.get("f", F.lit(1)).alias("repository"),
        stars_text(F.col("f")).try_cast("long").alias("stars"),
        usable_description(F.array_join(text, "\t")).alias("description"),
        F.when(F.col("whole"), _pushed(F.element_at("f", -1))).alias("pushed_at"))

"""The tab-separated line feed: decode received text into sightings, and encode sightings.

A received unit can hold several records separated by line feeds; a record holds five
tab-separated fields: language, repository, stars, description, pushed_at. Nothing is
quoted or escaped, and the text ``None`` stands for a missing value. Every line decodes
on its own, so decoding is a narrow (shuffle-free) transformation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.text import field_text, usable_description
from repopulse.functions.time import batch_of, floor_time, format_utc, parse_utc
from repopulse.operators.sightings import dedup_sightings

TOO_FEW_FIELDS = "too_few_fields"
BAD_STARS = "bad_stars"

ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def feed_records(lines: DataFrame) -> DataFrame:
    """One row per non-empty record: (line_seq, received_at, record_no, record).

    ``record_no`` numbers the pieces of a line from 0 before empty ones are skipped; one
    trailing carriage return is removed from each record.
    """
    pieces = lines.select("line_seq", "received_at",
                          F.posexplode(F.split("line", "\n", -1)).alias("record_no", "raw"))
    raw = F.col("raw")
    record = F.when(raw.endswith("\r"), F.expr("substring(raw, 1, length(raw) - 1)")).otherwise(raw)
    return (pieces.select("line_seq", "received_at", F.col("record_no").cast("int"),
                          record.alias("record"))
            .where(F.col("record") != ""))


def stars_text(fields: Column) -> Column:
    """The star field without white space around it."""
    return F.regexp_replace(F.get(fields, F.lit(2)), _EDGE_SPACE, "")


def reason_of(fields: Column, stars_text: Column) -> Column:
    """Why a record with these fields can't be read, null if it can."""
    plain = stars_text.rlike(_PLAIN_INTEGER) & stars_text.try_cast("long").isNotNull()
    return (F.when(F.size(fields) < 4, F.lit(TOO_FEW_FIELDS))
            .when(~plain | stars_text.isNull(), F.lit(BAD_STARS)))


def parse_records(records: DataFrame) -> DataFrame:
    """Split records into fields and attach the rejection reason (null when readable)."""
    fields = F.split("record", "\t", -1)
    stars = stars_text(F.col("f"))
    pushed = F.get(F.col("f"), 4)
    return (records.withColumn("f", fields)
            .withColumn("reason", reason_of(F.col("f"), stars))
            .withColumn("stars_text", stars)
            .withColumn("pushed_text", pushed))


def decode_feed(lines: DataFrame) -> DataFrame:
    """Typed sightings from feed lines; unreadable records are left out (see ``feed_rejects``)."""
    return accepted_rows(parse_records(feed_records(lines)))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The readable records of ``parse_records`` output, as typed sightings."""
    parsed = parsed.where(F.col("reason").isNull())
    pushed = F.col("pushed_text")
    return parsed.select(
        "line_seq", "record_no", "received_at",
        batch_of("received_at").alias("batch_id"),
        F.get(F.col("f"), 0).alias("language"),
        F.get(F.col("f"), 1).alias("repository"),
        F.col("stars_text").try_cast("long").alias("stars"),
        usable_description(F.get(F.col("f"), 3)).alias("description"),
        F.when(pushed.rlike(ISO_Z), parse_utc(pushed)).alias("pushed_at"))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Records that cannot be read, with the reason and the record text."""
    return rejected_rows(parse_records(feed_records(lines)))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The unreadable records of ``parse_records`` output, with their reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("line_seq", "record_no", "reason", "record"))


def encode_feed(sightings: DataFrame) -> DataFrame:
    """(seq, line): each sighting as one feed line the decoder reads back.

    Tabs and line breaks inside a field become spaces, so a line is always one record
    of exactly five fields.
    """
    rows = dedup_sightings(sightings.select("seq", "language", "repository", "stars",
                                            "description", "pushed_at"))
    line = F.concat_ws("\t",
                       field_text("language"), field_text("repository"), field_text("stars"),
                       field_text("description"),
                       field_text(format_utc("pushed_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")))
    return rows.select("seq", line.alias("line"))


def feed_reject_stats(lines: DataFrame) -> DataFrame:
    """Feed health: per arrival hour (UTC) and reason, rejected records and lines holding them."""
    parsed = parse_records(feed_records(lines)).where(F.col("reason").isNotNull())
    return (parsed.withColumn("hour", floor_time("received_at", 3600))
            .groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("records"),
                                           F.count_distinct("line_seq").alias("lines")))

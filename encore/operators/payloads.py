"""Raw JSON poll responses: validate bodies, quarantine bad ones, explode items.

A body is accepted if it is one complete JSON object whose ``items`` field is
an array. Each item is then parsed by itself and every field as text first, so
a field of an unexpected type is null and costs nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas

STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": schemas.CORRUPT_BODY}


def _read(text: str | Column, fields: str) -> Column:
    return F.from_json(text, fields, STRICT)


def _one_value(body: Column) -> Column:
    """True if ``body`` is one JSON value with nothing after it. What follows
    the value would have to close both an array and an object."""
    listed = _read(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    wrapped = _read(F.concat(F.lit('{"body":'), body, F.lit("}")), f"body string, {schemas.CORRUPT_BODY} string")
    return (F.size(listed) == 1) & wrapped["body"].isNotNull() & wrapped[schemas.CORRUPT_BODY].isNull()


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Payload rows (deduplicated by poll) with the parsed body and, for
    rejected ones, a reason: missing, empty, malformed or no_items."""
    polls = payloads.dropDuplicates(["poll_id"])
    parsed = polls.withColumn("_parsed", _read("body", f"items array<string>, {schemas.CORRUPT_BODY} string"))
    body = F.col("body")
    broken = F.col("_parsed").isNull() | F.col(f"_parsed.{schemas.CORRUPT_BODY}").isNotNull()
    reason = (
        F.when(body.isNull(), F.lit("missing"))
        .when(F.trim(body) == "", F.lit("empty"))
        .when(broken | ~F.coalesce(_one_value(body), F.lit(False)), F.lit("malformed"))
        .when(F.col("_parsed.items").isNull(), F.lit("no_items"))
    )
    return parsed.withColumn("reason", reason)


def rejected_bodies(parsed: DataFrame) -> DataFrame:
    """Rejected responses with poll id, listener, time, reason and body."""
    return parsed.where(F.col("reason").isNotNull()).select("poll_id", "user_id", "received_at", "reason", "body")


def payload_items(parsed: DataFrame) -> DataFrame:
    """One row per item of each accepted body, in the scanned-feed shape."""
    accepted = parsed.where(F.col("reason").isNull())
    exploded = accepted.select("poll_id", "user_id", "received_at", F.posexplode("_parsed.items").alias("item_pos", "item"))
    item = exploded.withColumn("item", _read("item", "played_at string, track string"))
    track = item.withColumn("track", _read("item.track", "id string, name string, duration_ms string, artists string"))
    credits = F.transform(_read("track.artists", "array<string>"), lambda artist: _read(artist, "id string, name string"))
    return track.withColumn("artists", credits).select(
        "poll_id", "user_id", "received_at", "item_pos",
        F.col("item.played_at").alias("played_at"),
        F.col("track.id").alias("track_id"),
        F.col("track.name").alias("track_name"),
        F.col("track.duration_ms").try_cast("long").alias("duration_ms"),
        F.transform("artists", lambda a: a["id"]).alias("artist_ids"),
        F.transform("artists", lambda a: a["name"]).alias("artist_names"),
    )

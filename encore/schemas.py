"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

ARTIST_CREDIT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

FEED_TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("artists", T.ArrayType(ARTIST_CREDIT)),
])

FEED_ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", FEED_TRACK),
])

# One row per poll of a listener's most recent plays, newest first.
PLAY_FEED = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(FEED_ITEM)),
])

# Raw poll responses as landed: the JSON body is parsed by the library.
FEED_PAYLOADS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CORRUPT_BODY = "_corrupt_body"

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

TRACKS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_ids", T.ArrayType(T.StringType())),
    T.StructField("duration_ms", T.LongType()),
])

FEATURE_COLUMNS = ("danceability", "energy", "valence", "tempo", "liveness")

AUDIO_FEATURES = T.StructType(
    [T.StructField("track_id", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in FEATURE_COLUMNS]
)

# The listening history, keyed by (user_id, played_at) and partitioned by the
# UTC date of the play.
HISTORY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("played_at_local", T.StringType()),
    T.StructField("play_date", T.DateType()),
])

HISTORY_COLUMNS = tuple(field.name for field in HISTORY.fields)
HISTORY_KEY = ("user_id", "played_at")

# The stored ranking, one row per listener and candidate.
RANKING = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("average_distance", T.DoubleType()),
])

# Polled items in one shape, whichever source they came from.
FEED_ITEMS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("poll_time", T.TimestampType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("played_at_text", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("artist_ids", T.ArrayType(T.StringType())),
    T.StructField("artist_names", T.ArrayType(T.StringType())),
])

REJECTED_ITEMS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("played_at", T.StringType()),
    T.StructField("reason", T.StringType()),
])

REJECTED_BODIES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
])

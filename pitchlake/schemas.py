"""Declared schemas of the stored tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = [
    "match_id", "event_id", "phase_number", "team_id", "player_id", "event_type",
    "x_coord", "y_coord", "field_zone", "gain_line", "outcome", "minute", "half",
    "is_set_piece", "event_time",
]

# The 14 wire fields: the stored event columns without field_zone.
WIRE_COLUMNS = [c for c in EVENT_COLUMNS if c != "field_zone"]

MATCH_EVENTS = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("phase_number", T.IntegerType()),
    T.StructField("team_id", T.IntegerType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("x_coord", T.FloatType()),
    T.StructField("y_coord", T.FloatType()),
    T.StructField("field_zone", T.StringType()),
    T.StructField("gain_line", T.ByteType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("minute", T.ShortType()),
    T.StructField("half", T.ShortType()),
    T.StructField("is_set_piece", T.ShortType()),
    T.StructField("event_time", T.TimestampType()),
])

EVENT_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("team_id", T.IntegerType()),
    T.StructField("position", T.StringType()),
    T.StructField("position_group", T.StringType()),
])

MATCHES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("home_team_id", T.IntegerType()),
    T.StructField("away_team_id", T.IntegerType()),
    T.StructField("competition", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("venue", T.StringType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("home_score", T.ShortType()),
    T.StructField("away_score", T.ShortType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "match_events": MATCH_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "players": PLAYERS,
    "matches": MATCHES,
    "metric_samples": METRIC_SAMPLES,
}

# Decoded message lines: message position plus the 14 wire fields.
DECODED_EVENTS_COLUMNS = ["msg_offset", "line_no"] + WIRE_COLUMNS

QUARANTINE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ALERT_COLUMNS = ["alert", "severity", "summary", "job", "instance", "ts", "value",
                 "state", "active_since"]

ALERT_STATES = T.StructType([
    T.StructField("alert", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("active_since", T.TimestampType()),
])

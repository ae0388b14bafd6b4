"""Which fields devices put into their messages, and what kinds of value they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.readings import LOG_POSITION, distinct_positions, with_decoded

#: A JSON string. Runs are taken whole, so long strings need no backtracking.
STRING = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def own_fields(text: Column) -> Column:
    """The distinct (field, kind) pairs of a JSON object's own fields, as an array.

    Read as a map to text, the string "5" and the number 5 would look alike. So each string, names
    included, first gets the letter s in front, with which no other kind of value begins.
    """
    fields = F.from_json(F.regexp_replace(text, STRING, '"s$1"'), "map<string,string>", {"allowSingleQuotes": "false"})
    first = lambda value: F.substring(value, 1, 1)
    kind = lambda value: (
        F.when(value.isNull(), "null").when(first(value) == "s", "text").when(first(value).isin("t", "f"), "boolean")
        .when(first(value) == "{", "object").when(first(value) == "[", "array").otherwise("number")
    )
    pair = lambda entry: F.struct(F.substring(entry["key"], 2, 2**31 - 1).alias("field"), kind(entry["value"]).alias("kind"))
    return F.array_distinct(F.transform(F.map_entries(fields), pair))


def payload_fields(messages: DataFrame) -> DataFrame:
    """One row per field and kind of value found in messages that are JSON objects, fields inside other values left out.

    ``kind`` is number, text, boolean, object, array or null. ``messages`` counts log positions, ``devices`` the
    distinct devices that sent them; ``first_seen`` and ``last_seen`` are the log's times.
    """
    objects = with_decoded(messages).where("is_object").select(*LOG_POSITION, "broker_time", "device_id", own_fields(F.col("value").cast("string")).alias("fields"))
    found = distinct_positions(objects).select("broker_time", "device_id", F.explode("fields").alias("f")).select("f.*", "broker_time", "device_id")
    # Counted by device first: a field that all messages share then leaves one row per device and task.
    by_device = found.groupBy("field", "kind", "device_id").agg(F.count("*").alias("n"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"))
    return by_device.groupBy("field", "kind").agg(
        F.sum("n").alias("messages"), F.count("device_id").alias("devices"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )

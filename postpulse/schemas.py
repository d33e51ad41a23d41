"""Declared schemas of the landed tables and of the post records.

Every reader passes one of these to ``spark.read.schema(...)`` so nothing is
inferred, and every operator returns columns of these types.
"""

from pyspark.sql import types as T

_L, _S, _TS, _I, _D = T.LongType(), T.StringType(), T.TimestampType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FEED_POLLS = _struct(("poll_id", _L), ("polled_at", _TS), ("story_ids", T.ArrayType(_L)))

ITEM_FETCHES = _struct(("fetch_id", _L), ("item_id", _L), ("fetched_at", _TS),
                       ("status_code", _I), ("payload", _S))

POST_MESSAGES = _struct(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S),
                        ("partition", _I), ("offset", _L), ("timestamp", _TS),
                        ("timestampType", _I))

POST_HISTORY = _struct(("id", _L), ("title", _S), ("text", _S), ("url", _S), ("author", _S),
                       ("score", _L), ("num_comments", _L), ("created_at", _TS),
                       ("fetched_at", _TS), ("batch_id", _L), ("written_at", _TS))

FEATURE_REQUESTS = _struct(("request_id", _L), ("post_id", _L), ("event_timestamp", _TS))

PREDICT_CALLS = _struct(("request_id", _L), ("received_at", _TS), ("route", _S), ("text", _S),
                        ("texts", T.ArrayType(_S)))

HTTP_LOG = _struct(("request_id", _L), ("ts", _TS), ("method", _S), ("path", _S),
                   ("status_code", _I), ("duration_s", _D))

LEXICON = _struct(("term", _S), ("weight", _I))

TABLES = {
    "feed_polls": FEED_POLLS,
    "item_fetches": ITEM_FETCHES,
    "post_messages": POST_MESSAGES,
    "post_history": POST_HISTORY,
    "feature_requests": FEATURE_REQUESTS,
    "predict_calls": PREDICT_CALLS,
    "http_log": HTTP_LOG,
    "lexicon": LEXICON,
}

# The nine fields of a post record, in wire order.
POST_FIELDS = ["id", "title", "text", "url", "author", "score", "num_comments",
               "created_at", "fetched_at"]

POST = _struct(("id", _L), ("title", _S), ("text", _S), ("url", _S), ("author", _S),
               ("score", _L), ("num_comments", _L), ("created_at", _TS), ("fetched_at", _TS))

SCORED_FIELDS = ["post_type", "sentiment_label", "sentiment_score"]

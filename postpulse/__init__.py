"""postpulse: Spark jobs for a social-post sentiment platform.

Posts are polled from a news feed, fetched as JSON items, published to a
message topic, validated, scored for sentiment, written to a partitioned
Parquet history, cached for serving, turned into point-in-time features,
summarised as batch and request metrics, and checked for data drift.  Every
step is a DataFrame operator; the streaming jobs compose them.
"""

__all__ = ["session", "schemas"]

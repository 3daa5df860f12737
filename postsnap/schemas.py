"""Declared schemas of the tables and records this library reads and writes.

Archives (Parquet or JSON lines), response-page bodies, schema documents and
staged files are always read with one of these schemas, never an inferred
one; the small side tables use the schema stored in their Parquet files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()

# Names of the four engagement counters, in record order.
COUNT_COLUMNS = ["retweet_count", "like_count", "reply_count", "quote_count"]

# A post as a search client returns it.
POST_FETCHED = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("text", S),
        T.StructField("author_id", S),
        T.StructField("username", S),
        T.StructField("retweet_count", I),
        T.StructField("like_count", I),
        T.StructField("reply_count", I),
        T.StructField("quote_count", I),
        T.StructField("created_at", TS),
        T.StructField("lang", S),
    ]
)

# A post as the archive keeps it: the fetched post plus the time of the fetch.
POST = T.StructType(POST_FETCHED.fields + [T.StructField("fetched_at", TS)])
POST_COLUMNS = POST.fieldNames()

# The nine-field post record a source emits.
RECORD = T.StructType(
    [
        T.StructField("tweet_id", S),
        T.StructField("tweet_body", S),
        T.StructField("author_id", S),
        T.StructField("retweet_count", I),
        T.StructField("like_count", I),
        T.StructField("reply_count", I),
        T.StructField("quote_count", I),
        T.StructField("created_at", TS),
        T.StructField("lang", S),
    ]
)
RECORD_COLUMNS = RECORD.fieldNames()

# A row in the load format, before the sink types it: time as unpadded text.
SINK_ROW = T.StructType(
    [
        T.StructField("tweet_id", S),
        T.StructField("tweet", S),
        T.StructField("author_id", S),
        T.StructField("retweet_count", I),
        T.StructField("like_count", I),
        T.StructField("reply_count", I),
        T.StructField("quote_count", I),
        T.StructField("lang", S),
        T.StructField("created_at", S),
    ]
)

# The sink table: 64-bit integers and a zone-less time in whole seconds.
SINK = T.StructType(
    [
        T.StructField("tweet_id", S),
        T.StructField("tweet", S),
        T.StructField("author_id", S),
        T.StructField("retweet_count", L),
        T.StructField("like_count", L),
        T.StructField("reply_count", L),
        T.StructField("quote_count", L),
        T.StructField("lang", S),
        T.StructField("created_at", TS),
    ]
)
SINK_COLUMNS = SINK.fieldNames()

# The sink's column types in schema-document terms.
SINK_DOCUMENT_TYPES = {
    "tweet_id": "STRING",
    "tweet": "STRING",
    "author_id": "STRING",
    "retweet_count": "INTEGER",
    "like_count": "INTEGER",
    "reply_count": "INTEGER",
    "quote_count": "INTEGER",
    "lang": "STRING",
    "created_at": "DATETIME",
}

# One raw search response page, as the JSON body of a search call holds it.
PAGE_POST = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("text", S),
        T.StructField("author_id", S),
        T.StructField("created_at", S),
        T.StructField("lang", S),
        T.StructField(
            "public_metrics",
            T.StructType(
                [
                    T.StructField("retweet_count", L),
                    T.StructField("reply_count", L),
                    T.StructField("like_count", L),
                    T.StructField("quote_count", L),
                ]
            ),
        ),
    ]
)
PAGE = T.StructType(
    [
        T.StructField("data", T.ArrayType(PAGE_POST)),
        T.StructField(
            "includes",
            T.StructType(
                [
                    T.StructField(
                        "users",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", S),
                                    T.StructField("username", S),
                                    T.StructField("name", S),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("result_count", L),
                    T.StructField("newest_id", S),
                    T.StructField("oldest_id", S),
                    T.StructField("next_token", S),
                ]
            ),
        ),
    ]
)

# Typed post rows parsed out of response pages.
PAGE_ROW = T.StructType(
    [
        T.StructField("page_id", L),
        T.StructField("request_id", L),
        T.StructField("tweet_id", S),
        T.StructField("text", S),
        T.StructField("author_id", S),
        T.StructField("username", S),
        T.StructField("retweet_count", L),
        T.StructField("like_count", L),
        T.StructField("reply_count", L),
        T.StructField("quote_count", L),
        T.StructField("lang", S),
        T.StructField("created_at", TS),
    ]
)

# Sink schema documents: {"fields": [{"name", "type", "mode"}, ...]}.
SCHEMA_DOCUMENT = T.StructType(
    [
        T.StructField(
            "fields",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", S),
                        T.StructField("type", S),
                        T.StructField("mode", S),
                    ]
                )
            ),
        )
    ]
)

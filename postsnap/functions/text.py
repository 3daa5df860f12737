"""Column expressions for post text: UTF-8 repair, mentions, hashtags, NFC."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# '@' at the start or after a non-word character, then a maximal ASCII word run.
MENTION_PATTERN = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"

# '#' at the start or after a character that is no letter, mark, digit or
# underscore, then a maximal run of those characters (Unicode classes).
HASHTAG_PATTERN = r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)"

# Retweet-style copies start with exactly this text.
RETWEET_PREFIX = "RT @"


def utf8_text(c: Column) -> Column:
    """Decode bytes (or re-check text) as UTF-8.

    Each maximal ill-formed subpart becomes one U+FFFD, as the Unicode
    standard recommends; well-formed input is returned byte for byte.
    """
    return F.make_valid_utf8(c.cast("string"))


def mentions(text: Column) -> Column:
    """Array of the lower-cased handles a text mentions (with repeats)."""
    return F.transform(F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1), F.lower)


def hashtags(nfc_text: Column) -> Column:
    """Array of the lower-cased hashtags of an NFC text (with repeats)."""
    return F.transform(F.regexp_extract_all(nfc_text, F.lit(HASHTAG_PATTERN), 1), F.lower)


def is_retweet(text: Column) -> Column:
    """True when the text starts with the retweet prefix; null text is False."""
    return F.coalesce(text.startswith(RETWEET_PREFIX), F.lit(False))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (Arrow-batched; null stays null)."""
    return text.map(
        lambda s: s if not isinstance(s, str) or s.isascii() else unicodedata.normalize("NFC", s)
    )


def _jvm_normalizer_available() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("com.ibm.icu.text.Normalizer")
        return True
    except Exception:
        return False


def nfc_text(text: Column) -> Column:
    """NFC form of a text column; null stays null.

    Spark SQL has no normalization function, but Spark ships ICU4J (used for
    collations), whose static ``Normalizer.compose(text, false)`` gives NFC
    and is called in the JVM through ``reflect``. Without ICU4J on the class
    path the Arrow-batched pandas UDF ``nfc`` is used instead.
    """
    if _jvm_normalizer_available():
        return F.when(
            text.isNotNull(),
            F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)),
        )
    return nfc(text)

"""The post archive: files of fetched posts, read with the declared post schema.

The archive may be Parquet (the default, optionally partitioned by UTC
creation date) or JSON lines with times written as ISO-8601 text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.datetimes import iso_to_utc
from ..operators.schema_docs import strict_json
from ..runtime import checkpoint_frame, spread_by
from ..schemas import POST, POST_COLUMNS

TIME_COLUMNS = ("created_at", "fetched_at")

# Times of a JSON-lines archive: a date and a time of day, with an optional fraction and zone.
JSON_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"

# Partitioned archive: the post columns plus the UTC creation date.
POST_BY_DAY = T.StructType(POST.fields + [T.StructField("created_date", T.DateType())])


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet post archive with the declared schema."""
    return spark.read.schema(POST).parquet(path)


def parse_post_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add the post columns and ``reason`` to rows that hold one archive line each.

    ``reason`` is 'invalid_json' when the line is not exactly one JSON object,
    'wrong_type' when a post field has another type than the post schema
    (text, a whole number of 32 bits, or text that is a real date and time),
    and null for a good line. Missing, null and undeclared fields are no
    fault. Times with a zone are converted to UTC, others are taken as UTC.
    """
    texts = T.StructType([T.StructField(c, T.StringType()) for c in POST_COLUMNS])
    values = T.StructType([T.StructField(c, T.VariantType()) for c in POST_COLUMNS])
    # Exploding an array of one keeps later filters from parsing the line again for every field they look at.
    parsed = lines.withColumn("_texts", F.explode(F.array(strict_json(F.col(column), texts))))
    # JSON numbers, objects and lists also read as text; their types are kept by the VARIANT form.
    parsed = parsed.withColumn("_values", F.explode(F.array(strict_json(F.col(column), values))))
    columns, fits = {}, F.lit(True)
    for field in POST.fields:
        text, value = F.col("_texts")[field.name], F.col("_values")[field.name]
        is_text = F.schema_of_variant(value) == "STRING"
        if field.name in TIME_COLUMNS:
            columns[field.name] = F.when(text.rlike(JSON_TIME_PATTERN), iso_to_utc(text))
            fit = is_text & columns[field.name].isNotNull()
        elif isinstance(field.dataType, T.IntegerType):
            columns[field.name] = text.try_cast("int")
            fit = (F.schema_of_variant(value) == "BIGINT") & columns[field.name].isNotNull()
        else:
            columns[field.name], fit = text, is_text
        fits = fits & (text.isNull() | F.coalesce(fit, F.lit(False)))
    reason = F.when(F.col("_texts").isNull(), "invalid_json").when(~fits, "wrong_type")
    return parsed.withColumns({**columns, "reason": reason}).drop("_texts", "_values")


def _json_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_post_lines(lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")))


def read_json_posts(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Read a JSON-lines archive with the declared schema; bad lines are left out.

    They are written to the folder ``quarantine``, if one is given, replacing
    what an earlier read has left there.
    """
    if quarantine is not None:
        json_post_quarantine(spark, path).write.mode("overwrite").parquet(quarantine)
    return _json_lines(spark, path).where(F.col("reason").isNull()).select(*POST_COLUMNS)


def json_post_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Bad lines of a JSON-lines archive, with file and reason (see ``parse_post_lines``)."""
    return _json_lines(spark, path).where(F.col("reason").isNotNull()).select("file", "reason", "line")


def add_posts(spark: SparkSession, path: str, posts: DataFrame) -> None:
    """Append to the archive at ``path`` each distinct row of ``posts`` that it does not hold yet.

    All columns are compared, with nulls equal, so adding the same rows again
    changes nothing. Only archived rows with an id among the new ones are
    compared. If an append stops half-way, the next one adds what is missing.
    """
    new = checkpoint_frame(posts.select(*POST_COLUMNS).distinct())
    held = read_posts(spark, path).join(new.select("id").distinct(), "id", "left_semi")
    held = held.select(*[F.col(c).alias(f"held_{c}") for c in POST_COLUMNS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in POST_COLUMNS])
    checkpoint_frame(new.join(held, same, "left_anti")).write.mode("append").parquet(path)


def write_json_posts(posts: DataFrame, path: str) -> None:
    """Write posts as JSON lines, times as text with six fraction digits."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    posts.select(
        *[F.date_format(c, fmt).alias(c) if c in TIME_COLUMNS else F.col(c) for c in POST_COLUMNS]
    ).write.option("ignoreNullFields", "false").mode("errorifexists").json(path)


def with_created_date(posts: DataFrame) -> DataFrame:
    """Add ``created_date``, the UTC calendar date of ``created_at``."""
    return posts.withColumn("created_date", F.to_date("created_at"))


def write_posts_by_day(posts: DataFrame, path: str, replace_dates: bool = False) -> None:
    """Write posts partitioned by UTC creation date (a null date is its own partition).

    With ``replace_dates`` the write replaces exactly the dates present in
    ``posts`` (dynamic partition overwrite) and leaves every other date; the
    rows are clustered by date (each date over a few tasks) so each task
    writes few partition files.
    """
    spark = posts.sparkSession
    out = spread_by(with_created_date(posts), ["created_date"])
    writer = out.write.partitionBy("created_date")
    if replace_dates:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            writer.mode("overwrite").parquet(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    else:
        writer.mode("errorifexists").parquet(path)


def read_posts_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned archive; filters on ``created_date`` prune folders."""
    return spark.read.schema(POST_BY_DAY).parquet(path)

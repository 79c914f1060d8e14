"""The outside demographic feed.

It is produced elsewhere, so its schema is inferred (with ``mergeSchema``, so
a corrupt file that sorts first cannot break inference) and then validated: an
explicit schema with a wrong type would make Spark skip every file as corrupt
and silently return no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.schema import DEMOGRAPHIC_REQUIRED


class FeedSchemaError(ValueError):
    """The feed lacks a required column or carries it with a wrong type."""


def validate_feed_schema(schema: T.StructType) -> None:
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, accepted in DEMOGRAPHIC_REQUIRED.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not isinstance(fields[name], accepted):
            problems.append(f"column {name} has type {fields[name].simpleString()}")
    if problems:
        raise FeedSchemaError("demographic feed rejected: " + "; ".join(problems))


def normalize_feed(df: DataFrame) -> DataFrame:
    """Validate, then read ``dt`` as UTF-8 text and integers at their widths.

    ``dt`` may arrive as unannotated Parquet binary; casting binary to string
    decodes it as UTF-8 without a session setting.
    """
    validate_feed_schema(df.schema)
    return df.withColumns(
        {
            "dt": F.col("dt").cast("string"),
            "guid": F.col("guid").cast("long"),
            "age": F.col("age").cast("int"),
            "gender": F.col("gender").cast("int"),
        }
    )


def read_demographic_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read feed files, skipping corrupt ones, and validate the schema."""
    df = (
        spark.read.option("mergeSchema", True)
        .option("ignoreCorruptFiles", True)
        .parquet(*paths)
    )
    return normalize_feed(df)


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per slice: rows and counts of missing or unknown values and of times
    whose day part is not a calendar date written yyyy-MM-dd."""
    day = F.substring_index(F.col("dt"), " ", 1)
    good_day = day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return feed.groupBy("device", "log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("guid").isNull()).alias("null_guid"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("age") == -1).alias("unknown_age"),
        F.count_if(F.col("gender").isNull()).alias("null_gender"),
        F.count_if(~F.coalesce(good_day, F.lit(False))).alias("bad_dt"),
    )


# Reference SQL (DuckDB) over a ``demographic_views`` view.
VALIDATE_DEMOGRAPHIC_FEED_SQL = """
SELECT device, log_date, count(*) AS rows,
       count(*) FILTER (WHERE guid IS NULL) AS null_guid,
       count(*) FILTER (WHERE age IS NULL) AS null_age,
       count(*) FILTER (WHERE age = -1) AS unknown_age,
       count(*) FILTER (WHERE gender IS NULL) AS null_gender,
       count(*) FILTER (WHERE NOT coalesce(
           regexp_full_match(split_part(decode(dt), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND strftime(TRY_CAST(split_part(decode(dt), ' ', 1) AS DATE), '%Y-%m-%d') = split_part(decode(dt), ' ', 1),
           false)) AS bad_dt
FROM demographic_views GROUP BY 1, 2
"""

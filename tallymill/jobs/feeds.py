"""Miscellaneous file feeds: restaurant tips, movies, quarterly macro indicators, key-value dumps and people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sort_array,
    try_add,
    try_divide,
)

from tallymill.functions.dates import quarter_end
from tallymill.functions.json import json_integer
from tallymill.functions.text import split_literal
from tallymill.operators.encoding import collect_categories, multi_hot_array, multi_hot
from tallymill.operators.reshape import stack
from tallymill.sources import catalog
from tallymill.sources.delimited import TextLayout, read_warehouse_text
from tallymill.sources.json import read_json_lines
from tallymill.sources.text import Paths

TIPS_LAYOUT = TextLayout(
    """total_bill double, tip double, sex string, smoker string,
       day string, time string, size int, message string""",
    quoted=True,
    header=True,
    skip_lines=(0, 2, 3),
    null_markers=("", "NA", "NULL"),
    column_null_markers={"message": ("foo",)},
)
MOVIES_LAYOUT = TextLayout(
    "movie_id string, title string, genres string", separator="::"
)
MACRO_LAYOUT = TextLayout(
    "area string, year int, quarter int, realgdp double, infl double, unemp double",
    separator=r"[ \t]+",
    is_pattern=True,
    header=True,
)
MACRO_INDICATORS = ("realgdp", "infl", "unemp")
PAIRS_SCHEMA = "key int, value string"


def with_tip_rate(tips: DataFrame) -> DataFrame:
    """Add ``rate``, the tip as a fraction of the bill; null if the bill is 0."""
    return tips.withColumn("rate", try_divide("tip", "total_bill"))


def parse_movies(raw_movies: DataFrame) -> DataFrame:
    """Keep movies with a numeric id and parse ``genres`` into a sorted, deduplicated array."""
    genres = sort_array(array_distinct(split_literal("genres", "|", drop_empty=True)))
    valid_movies = raw_movies.filter(col("movie_id").rlike(r"^[0-9]{1,18}\z"))
    return valid_movies.select(
        col("movie_id").try_cast("long"), "title", genres.alias("genres")
    )


def with_genre_indicators(movies: DataFrame) -> DataFrame:
    """Multi-hot encode all observed genres, both as a ``flags`` array and as ``Genre_`` columns."""
    genres = collect_categories(movies, explode("genres"))
    flags = multi_hot_array("genres", genres).alias("flags")
    return movies.select("*", flags, *multi_hot("genres", genres, "Genre_"))


def unpivot_macro_indicators(df: DataFrame) -> DataFrame:
    """Unpivot quarterly indicators to long format, dated at quarter end. Missing values are dropped."""
    quarterly = df.filter(col("year") >= 1900).withColumn(
        "quarter_end", quarter_end("year", "quarter")
    )
    return stack(
        quarterly.filter(isnotnull("quarter_end")),
        ["area", "quarter_end"],
        MACRO_INDICATORS,
    )


def load_pairs(
    spark: SparkSession,
    paths: Paths,
    table: str,
    *,
    overwrite: bool = False,
    line_sep: str | None = None
) -> None:
    """Load warehouse text files into a key-value table, creating it if it does not exist."""
    catalog.create_table(spark, table, PAIRS_SCHEMA)
    pairs = read_warehouse_text(spark, paths, spark.table(table).schema, line_sep)
    catalog.write_table(pairs, table, overwrite=overwrite)


def read_people(
    spark: SparkSession, paths: Paths, line_sep: str | None = None
) -> DataFrame:
    """Read people from JSON Lines files. Records with a non-integer age are kept with a null age."""
    return read_json_lines(
        spark, paths, "name string, age variant", line_sep
    ).withColumn("age", json_integer("age"))


def count_people_by_age(people: DataFrame) -> DataFrame:
    """Group by age, including null, and return next year's age, the total count and the count over 21."""
    return people.groupBy("age").agg(
        try_add("age", lit(1)).alias("next_age"),
        count("*").alias("n_people"),
        count_if(col("age") > 21).alias("n_over_21"),
    )

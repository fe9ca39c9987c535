"""Readers for the CSV inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.sources.schemas import SCHEMAS
from webvane.sources.tables import read_table

# Quotes are escaped by doubling, an empty field is null and "" is the empty string. Spark only
# distinguishes the last two if nullValue is non-empty, so use a sentinel that never occurs in data.
_CSV_OPTIONS = {"escape": '"', "nullValue": "\x00"}


def read_country_list(
    spark: SparkSession, data_dir: str, country_file: str | None
) -> DataFrame:
    """Read the countries to report on from `country_file`, or the `country_list` table if None.

    The file is maintained manually and has no header. Its second field is optional.
    """
    if country_file is None:
        return read_table(spark, data_dir, "country_list")
    df = (
        spark.read.schema(SCHEMAS["country_list"])
        .options(**_CSV_OPTIONS)
        .csv(country_file)
    )
    return df.filter(F.col("code").isNotNull())


def read_page_summaries(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> DataFrame:
    """Page summaries from files with a header under `<folder>/table_suffix=<snapshot>/`.

    A header that contradicts the schema fails the read. A line that does not fit the schema is
    kept, with its text in `unreadable_line`. Spark cannot split files whose values may hold line
    breaks; turn `multiline` off for deliveries of few, very large files that have none.
    """
    return (
        spark.read.schema(f"{SCHEMAS['summary_pages']}, unreadable_line string")
        .options(header=True, enforceSchema=False, multiLine=multiline, **_CSV_OPTIONS)
        .option("columnNameOfCorruptRecord", "unreadable_line")
        .csv(input_dir)
    )

"""Read saved price pages from files into the ``price_pages`` schema.

The id comes from the file name, and the modification time is used as the retrieval time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    split_part,
    substring_index,
)


def parse_file_number() -> Column:
    """Parse the numeric id from the input file's name.

    A non-numeric name fails the job, since a skipped file would be mistaken for missing data.
    """
    file_id = substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    error_message = concat(
        "_metadata.file_path", lit(" must be named after its numeric id")
    )
    return coalesce(file_id, raise_error(error_message))


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``PRODUCT/PAGE_ID.html`` files as ``price_pages``; all products share one id space."""
    pages_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.html", recursiveFileLookup=True
    )
    return pages_df.select(
        parse_file_number().alias("page_id"),
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("product"),
        col("_metadata.file_path").alias("source_url"),
        col("_metadata.file_modification_time").alias("retrieved_at"),
        col("value").alias("html"),
    )

"""Bronze from a folder of delivered JSON documents, each an array of sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.joins import attach_by_key
from claimlake.plans.layers import bronze_layer
from claimlake.schema import RECORD_FIELDS
from claimlake.sources.feed import is_complete_json
from claimlake.sources.files import read_nested_json, saved_table


def unreadable_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``path`` of every document that is not valid JSON as a whole, such as one that was cut off."""
    texts = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return texts.where(~is_complete_json(F.trim("value"))).select(F.col("_metadata.file_path").alias("path"))


def records_of_documents(spark: SparkSession, folder: str, unreadable: DataFrame) -> DataFrame:
    """The sale records of all documents but the ``unreadable`` ones, under the declared schema.

    A record may be spread over several lines.  The reader keeps what it finds
    before a cut-off, so a document is left out as a whole.
    """
    read = read_nested_json(spark, folder, recursiveFileLookup=True).select(*RECORD_FIELDS, F.col("_metadata.file_path").alias("path"))
    return attach_by_key(read, unreadable, ["path"], how="left_anti").select(*RECORD_FIELDS)


def bronze_from_documents(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bronze claim rows of the documents in ``folder``, and the paths of those that could not be read."""
    unreadable = saved_table(unreadable_documents(spark, folder), "unreadable-documents")
    return bronze_layer(records_of_documents(spark, folder, unreadable)), unreadable

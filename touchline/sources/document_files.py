"""Reader for source documents, stored one per edition at ``<competition_id>/<year>/cup.json``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import EDITION_KEY
from touchline.sources.text_files import read_text_files

DOCUMENT_FILE_NAME = "cup.json"


def read_document_files(
    spark: SparkSession, folder: str, file_name: str = DOCUMENT_FILE_NAME
) -> DataFrame:
    """Read each file into ``body``, keyed by the edition in its path. Skip non-matching paths."""
    files = read_text_files(spark, folder, file_name, wholetext=True).withColumns(
        {
            "competition_id": F.get("path", 0).try_cast("bigint"),
            "year": F.get("path", 1).try_cast("int"),
        }
    )
    # Require the canonical path so that 7/2026 and 007/2026 cannot map to the same edition.
    canonical = F.array(
        *[F.col(key).cast("string") for key in EDITION_KEY], F.lit(file_name)
    )
    return files.filter(F.col("path") == canonical).select(
        *EDITION_KEY, F.col("text").alias("body")
    )

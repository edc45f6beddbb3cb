"""Read rule and FAQ documents from a folder of text files."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.session import configure


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as a ``schemas.DOCUMENTS`` row, with its URI as the source."""
    files = (
        configure(spark)
        .read.format("binaryFile")
        .load(str(path), recursiveFileLookup=True)
    )
    return files.selectExpr(
        "path AS source_uri",
        "modificationTime AS updated_ts",
        "make_valid_utf8(CAST(content AS string)) AS body",
    )

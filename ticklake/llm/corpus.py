"""Text corpus tables, and the split into training and held-out documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns it to this fold. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_update_columns(documents: DataFrame, text: Column) -> dict[str, Column]:
    """Return the column updates for a new text: `text`, plus `n_chars` if that column exists."""
    if "n_chars" in documents.columns:
        return {"text": text, "n_chars": F.length(text).cast("long")}
    return {"text": text}

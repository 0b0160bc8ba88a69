"""Streaming ingestion of landed customer exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martsmith.ingest.loads import select_valid_records, rejected
from martsmith.sinks.folders import append_batch, read_batches
from martsmith.sources.landing import validate_records
from martsmith.sources.schemas import CUSTOMERS, LANDING_FILES
from martsmith.streaming.feeds import deduplicate_stream, start_job
from martsmith.workspace import cached

_SCHEMA = StructType(LANDING_FILES.part("file_name").fields + CUSTOMERS.schema.fields)


def read_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/{CUSTOMERS.name}", _SCHEMA)


def follow_customer_files(
    files: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends valid records to the customers table and quarantines the rest.

    Files are deduplicated by name and content. The state store holds only a hash of each file's
    content.
    """
    exports = files.filter(col("source_name") == CUSTOMERS.name)
    hashed = exports.withColumn("digest", sha2("content", 256))
    new_files = deduplicate_stream(hashed, "file_name", "digest").drop("digest")
    validated = validate_records(new_files, [CUSTOMERS])

    def write_batch(records: DataFrame, batch_id: int) -> None:
        with cached(records):
            customers = select_valid_records(records, CUSTOMERS).select(*_SCHEMA.names)
            append_batch(customers, f"{out_dir}/{CUSTOMERS.name}", batch_id)
            append_batch(rejected(records), f"{out_dir}/quarantine", batch_id)

    return start_job(validated, "append", write_batch, out_dir, interval)

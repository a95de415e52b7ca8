"""Spacecraft journey catalogue with TTL-based expiry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.times import REPORTING_TIME
from tillflow.sources.batch_tables import PARQUET, Storage
from tillflow.sources.expiring import ExpiringTable
from tillflow.sources.tables import SCHEMAS, read_table

# Time to live for each catalogue write.
TTL_SECONDS = 10_000_000


def open_journey_catalogue(
    spark: SparkSession, path: str, storage: Storage = PARQUET
) -> ExpiringTable:
    """Open the catalogue table. Write timestamp ties are resolved by keeping the later arrival."""
    schema = SCHEMAS["journey_writes"]
    return ExpiringTable(spark, path, schema, ["journey_id"], ["write_id"], storage)


def journey_ttl_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert prior years' writes, then the reporting year's, and return unexpired journeys."""
    writes = read_table(spark, data_dir, "journey_writes")
    is_current_year = F.col("written_at") >= F.lit(
        REPORTING_TIME.replace(month=1, day=1)
    )
    catalogue = open_journey_catalogue(spark, new_work_folder(spark, "journeys"))
    catalogue.upsert(writes.where(~is_current_year), TTL_SECONDS)
    catalogue.upsert(writes.where(is_current_year), TTL_SECONDS)
    return catalogue.read(as_of=REPORTING_TIME).drop("write_id")

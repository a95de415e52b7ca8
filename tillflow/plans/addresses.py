"""Jobs and reports on the national address file, by department, source and commune."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.numbers import to_double
from tillflow.functions.strings import (
    capitalize_first,
    look_up,
    null_if_empty,
    trimmed_length,
)
from tillflow.operators.joins import count_by
from tillflow.operators.layout import estimate_task_count
from tillflow.sources.files import read_csv, write_csv
from tillflow.sources.tables import SCHEMAS, read_table

# Labels by address source code. Downstream consumers depend on these exact spellings.
SOURCE_LABELS = {
    "OSM": "OpenStreeMap",
    "OD": "OpenData",
    "O+O": "OpenData OSM",
    "CAD": "Cadastre",
    "C+O": "Cadastre OSM",
}

# Much larger than the number of departments, so few of them hash to the same partition.
_MAX_WRITERS = 2048
_SPLIT_SCHEMA = (
    f"{SCHEMAS['addresses']}, code_departement string, libelle_source string"
)


def department_code(postal_code: Column) -> Column:
    """Return the first two characters of a postal code, without trimming or validation."""
    return F.substring(postal_code, 1, 2)


def with_department_and_source_label(addresses: DataFrame) -> DataFrame:
    """Add ``code_departement`` and the source label ``libelle_source``, null where unknown."""
    return addresses.withColumns(
        {
            "code_departement": department_code(null_if_empty(F.col("code_postal"))),
            "libelle_source": look_up(F.col("code_source_bano"), SOURCE_LABELS),
        }
    )


def count_addresses_by_department(addresses: DataFrame) -> DataFrame:
    """Count addresses per department, with the overall row count in ``file_total``."""
    counts = count_by(
        with_department_and_source_label(addresses),
        ["code_departement"],
        "address_count",
    )
    file_total = addresses.agg(F.count("*")).scalar()
    return counts.dropna(subset="code_departement").withColumn("file_total", file_total)


def summarize_source_quality(addresses: DataFrame) -> DataFrame:
    """Count rows, distinct IDs and rows with valid coordinates per department and source."""
    latitude = to_double(F.trim("latitude"))
    longitude = to_double(F.trim("longitude"))
    return (
        with_department_and_source_label(addresses)
        .groupBy("code_departement", "libelle_source")
        .agg(
            F.count("*").alias("address_count"),
            F.count_distinct("id_bano").alias("distinct_ids"),
            F.count_if((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)).alias(
                "located_count"
            ),
        )
    )


def build_commune_name_features(addresses: DataFrame, suffix: str) -> DataFrame:
    """Return each commune name's address count, trimmed length, capitalized form and suffix flag.

    ``suffix_total`` is the address count across all communes whose name ends with ``suffix``.
    """
    name = F.col("commune")
    renamed = addresses.withColumnRenamed("nom_commume", "commune")
    communes = count_by(renamed, ["commune"], "address_count")
    suffix_total = communes.agg(
        F.sum(F.when(name.endswith(suffix), F.col("address_count")))
    )
    return communes.withColumns(
        {
            "trimmed_length": trimmed_length(name),
            "capitalized": capitalize_first(name),
            f"ends_in_{suffix}": name.endswith(suffix),
            "suffix_total": F.coalesce(suffix_total.scalar(), F.lit(0)),
        }
    )


def split_by_department(
    spark: SparkSession, input_path: str, output_path: str, single_file: bool = True
) -> None:
    """Overwrite ``output_path`` with the addresses partitioned by ``departement``.

    A single job writes all partitions. By default, each is one semicolon-separated file written by
    one task. With ``single_file=False``, a department is split across tasks and files according to
    its size. Addresses without a postal code are dropped.
    """
    raw_df = read_csv(spark, input_path, SCHEMAS["addresses"])
    df = with_department_and_source_label(raw_df).dropna(subset="code_departement")
    df = df.withColumn("departement", F.col("code_departement"))
    if single_file:
        df = df.repartition(
            min(estimate_task_count(raw_df), _MAX_WRITERS), "departement"
        )
    else:
        df = df.hint("rebalance", "departement")
    write_csv(df, output_path, separator=";", partition_by=["departement"])


def read_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the addresses from all partitions written by `split_by_department`."""
    return read_csv(spark, folder, _SPLIT_SCHEMA, separator=";")


def address_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the address count per department."""
    return count_addresses_by_department(read_table(spark, data_dir, "addresses"))


def address_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address and geocoding coverage per department and source."""
    return summarize_source_quality(read_table(spark, data_dir, "addresses"))


def commune_name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commune name features, with the address count for names ending in ``n``."""
    return build_commune_name_features(read_table(spark, data_dir, "addresses"), "n")

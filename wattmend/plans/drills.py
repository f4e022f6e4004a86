"""Publish telemetry with injected faults as a test dataset for the other jobs."""

from pyspark.sql import DataFrame, SparkSession

from wattmend.operators.faults import inject_faults, mark_faults
from wattmend.panel import Panel
from wattmend.schemas import TELEMETRY_SCHEMA
from wattmend.sources.tables import read_table, write_table
from wattmend.sources.telemetry import read_deliveries


def publish_with_faults(
    spark: SparkSession, dataset: str, drills_path: str, output_dir: str
) -> DataFrame:
    """Inject the faults from the drills table into a dataset and write the result to ``output_dir/faulted``.

    The written dataset has only the canonical columns. The returned DataFrame also includes ``fault_factor``.
    """
    drills_df = read_table(spark, drills_path)
    faulted = inject_faults(
        Panel.of(read_deliveries(spark, dataset), TELEMETRY_SCHEMA), drills_df
    ).select(*TELEMETRY_SCHEMA)
    published = faulted.stored(lambda df: write_table(df, f"{output_dir}/faulted"))
    return mark_faults(published, drills_df).rows.select(
        *TELEMETRY_SCHEMA, "fault_factor"
    )

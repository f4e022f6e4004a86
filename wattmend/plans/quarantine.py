"""Schema enforcement: every record is either accepted or quarantined with a reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.operators.quality import judge_records
from wattmend.sources.scratch import frees_its_scratch
from wattmend.sources.tables import write_tables
from wattmend.sources.telemetry import read_raw


@dataclass(frozen=True)
class QuarantineResult:
    accepted: DataFrame
    quarantine: DataFrame


@frees_its_scratch
def run_quarantine(
    spark: SparkSession, dataset: str, output_dir: str
) -> QuarantineResult:
    """Validate each record and write it to either ``records/verdict=accepted`` or ``records/verdict=quarantine``.

    A null ``is_holiday`` defaults to false in accepted records. Quarantined records keep their original values.
    """
    validated_df = judge_records(read_raw(spark, dataset)).selectExpr(
        "* EXCEPT (is_holiday)",
        "IF(reason IS NULL, is_holiday IS TRUE, is_holiday) AS is_holiday",
    )
    # Write each partition directory separately, since a single partitioned write would sort all records by verdict.
    is_accepted = F.isnull("reason")
    partitions = {
        "verdict=accepted": validated_df.where(is_accepted),
        "verdict=quarantine": validated_df.where(~is_accepted),
    }
    accepted_df, quarantine_df = write_tables(
        f"{output_dir}/records", partitions
    ).values()
    return QuarantineResult(accepted_df.drop("reason", "copies"), quarantine_df)

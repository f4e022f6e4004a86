"""Spark session helpers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def disable_union_output_partitioning(spark: SparkSession) -> None:
    """Make the session shuffle a union before joining it, as Spark did before 4.1.

    Spark 4.1 may instead reuse the partitioning of the union's inputs. In 4.1.2, a shuffle join planned
    that way can fail at runtime because its two sides report different partition counts.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave the cluster idle.

    The actions inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

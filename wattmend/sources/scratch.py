"""Intermediate tables in the cluster's shared checkpoint folder.

A result that multiple actions read is materialized once as Parquet. This truncates its lineage, survives
executor loss, and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import chain
from typing import Concatenate, ParamSpec, TypeVar
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmend.sources.files import ManagedFolder, qualified
from wattmend.sources.tables import write_table

P = ParamSpec("P")
R = TypeVar("R")
Batches = Iterator[pa.RecordBatch]

_SCOPE_PROPERTY = "wattmend.scratchFolder"
_app_folders: dict[str, str] = {}
_app_folders_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _app_folders_lock:
        if app_id not in _app_folders:
            folder = ManagedFolder(spark, get_scratch_root(spark), "wattmend")
            folder.remove_on_exit()
            _app_folders[app_id] = folder.path
    return _app_folders[app_id]


def _get_current_folder(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the current :func:`scratch_scope`, or else on application exit."""
    return f"{_get_current_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for a ``with`` block and delete it on exit. Data staged in it must not be read later.

    The scope is a Spark local property, so it also covers actions that the block runs in parallel.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = ManagedFolder(spark, _get_current_folder(spark), "scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


def frees_its_scratch(
    job: Callable[Concatenate[SparkSession, P], R],
) -> Callable[Concatenate[SparkSession, P], R]:
    """Decorate a job to run in a :func:`scratch_scope`. Returned DataFrames must read only its written outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> R:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` in scratch space and return a DataFrame that reads it back."""
    return write_table(frame, new_scratch_path(frame.sparkSession, label))


def stage_batches(
    frame: DataFrame, func: Callable[[Batches], Batches], schema: StructType, label: str
) -> DataFrame:
    """Stage ``frame.mapInArrow(func, schema)`` like :func:`stage`, where ``func`` builds long arrays from narrow rows.

    Spark writes arrays element by element, so each task instead writes its Arrow batches directly in columnar form.
    Falls back to Spark's writer if PyArrow cannot access the shared folder.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    try:
        fs, folder = FileSystem.from_uri(quote(qualified(spark, path), safe=":/@"))
        fs.create_dir(folder)
    except (pa.ArrowException, OSError):
        return write_table(frame.mapInArrow(func, schema), path)

    def write_partition(batches: Batches) -> Batches:
        results = func(batches)
        if (first_batch := next(results, None)) is not None:
            # Safe to retry: readers skip a failed attempt's hidden file, and all attempts share one final file name.
            temp_path = f"{folder}/.attempt-{uuid4().hex}"
            flat_columns = [
                field.name
                for field in first_batch.schema
                if not pa.types.is_nested(field.type)
            ]
            writer_options = {
                "compression": "zstd",
                "use_dictionary": flat_columns,
                "write_statistics": flat_columns,
            }
            with pq.ParquetWriter(
                temp_path, first_batch.schema, fs, **writer_options
            ) as writer:
                for batch in chain([first_batch], results):
                    writer.write_batch(batch)
            fs.move(
                temp_path,
                f"{folder}/part-{TaskContext.get().partitionId():05d}.parquet",
            )
        yield from ()

    frame.mapInArrow(write_partition, schema).write.format("noop").mode("append").save()
    return spark.read.schema(schema).parquet(path)

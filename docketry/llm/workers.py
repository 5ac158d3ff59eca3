"""Run this package's Python UDFs on the executors, in Arrow batches of bounded size.

Each Python operator in a stage needs its own long-lived worker process. This package therefore
uses at most one per stage, and workers clear their cached lookup tables when the stage changes.
"""

import gc
import io
import zipfile
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from docketry.functions.columns import or_default
from docketry.session import new_scratch_path
from docketry.sources.folders import FileSystem

T = TypeVar("T")

_LIBRARY_DIR = Path(__file__).parents[1]

# Spark's default suits small rows. Processing a text batch takes several times its size in memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_stage_caches: list[Any] = []


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to current and future executors, and limit the Arrow batch size.

    A user-configured batch size is not overridden. If the library was loaded from an archive, it
    has already been shipped with ``--py-files``.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    if spark.sparkContext not in _prepared_contexts and _LIBRARY_DIR.is_dir():
        archive_path = f"{new_scratch_path(spark, _LIBRARY_DIR.name)}.zip"
        FileSystem(spark, archive_path).create(archive_path, _zip_library())
        spark.sparkContext.addPyFile(archive_path)
        _prepared_contexts.add(spark.sparkContext)


def kept_for_stage(build: Callable[..., T]) -> Callable[..., T]:
    """Cache the latest result of ``build`` across a worker's tasks until the stage changes."""
    cached_fn = lru_cache(maxsize=1)(build)
    _stage_caches.append(cached_fn)
    return cached_fn


def clear_stale_stage_caches() -> None:
    """Clear anything this worker cached for a stage other than the running task's."""
    _switch_stage(TaskContext.get().stageId())


@lru_cache(maxsize=1)
def _switch_stage(stage: int) -> None:
    """Clear the stage caches. ``lru_cache`` ensures this only runs when the stage changes."""
    populated_caches = [cache for cache in _stage_caches if cache.cache_info().currsize]
    for cache in populated_caches:
        cache.cache_clear()
    if populated_caches:
        gc.collect()


def apply_batch_udf(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[Any] | pa.Array],
    result_type: DataType | str,
) -> Column:
    """Return a column for ``df`` that applies ``batch_fn`` to Arrow batches of ``input_col``.

    ``batch_fn`` must return one result per input value.
    """
    prepare_workers(df.sparkSession)
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        clear_stale_stage_caches()
        result = pa.array(batch_fn(batch), arrow_type)
        # Workers are reused across jobs and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply, spark_type)(input_col)


def apply_text_udf(
    df: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence[Any]],
    result_type: DataType | str,
    column: str = "text",
) -> Column:
    """Like ``apply_batch_udf``, but pass full texts as UTF-8 bytes, with nulls as empty bytes."""
    text_bytes = or_default(col(column).cast("string"), "").cast("binary")
    return apply_batch_udf(
        df, text_bytes, lambda batch: batch_fn(batch.to_pylist()), result_type
    )


def decoded(text: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes (which Spark strings may contain) with U+FFFD."""
    return text.decode("utf-8", "replace")


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_LIBRARY_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_LIBRARY_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()

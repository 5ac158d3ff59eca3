"""Atomic, idempotent publishing of batch job output tables."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from docketry.session import new_scratch_path
from docketry.sources.store import Change, Store, Update, Version
from docketry.sources.tables import (
    BaseSnapshot,
    DataDir,
    normalize_data_dirs,
    fingerprint,
    read_tables,
)

TableChanges = Mapping[str, Change]

# These tables reference each other, so they must come from the same version lineage.
_LINKED_TABLES = {"cases", "case_notes"}


def open_output_store(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Store:
    """Open the store in ``output_dir``, defaulting to a new one in the shared scratch directory."""
    return Store(spark, output_dir or new_scratch_path(spark, job_name))


def publish_once(
    store: Store, idempotency_key: Sequence[Any], build: Callable[[], TableChanges]
) -> Version:
    """Publish the result of ``build``, unless the current version has the same ``idempotency_key``."""
    run_hash = _digest(idempotency_key)
    current = store.current()
    if current and current.labels.get("run") == run_hash:
        return current
    return store.publish(build(), {"run": run_hash})


def run_job(
    spark: SparkSession,
    job_name: str,
    data_dir: DataDir,
    input_tables: Sequence[str],
    output_dir: str | None,
    build: Callable[..., TableChanges],
    *parameters: Any,
) -> Version:
    """Publish ``build(*input tables)`` as the next version in ``output_dir``.

    The output depends only on the input, never on a previous output, so reruns are idempotent.
    A rerun with unchanged input and ``parameters`` is a no-op.
    """
    store = open_output_store(spark, output_dir, job_name)
    if store.root in normalize_data_dirs(data_dir):
        raise ValueError("the output folder must not be the input folder")

    def build_and_validate() -> TableChanges:
        changes = build(*read_tables(spark, data_dir, *input_tables))
        current = store.current()
        retained_tables = (
            _LINKED_TABLES.intersection(current.layouts if current else ())
            - changes.keys()
        )
        if retained_tables and _LINKED_TABLES & changes.keys():
            raise ValueError(
                f"{store.root} holds {min(retained_tables)}, which this output would not fit"
            )
        return changes

    return publish_once(
        store,
        [job_name, *fingerprint(spark, data_dir, *input_tables), *parameters],
        build_and_validate,
    )


def run_incremental_job(
    spark: SparkSession,
    job_name: str,
    data_dir: DataDir,
    state_tables: Sequence[str],
    change_tables: Sequence[str],
    output_dir: str | None,
    build: Callable[..., Update],
    *parameters: Any,
) -> Version:
    """Publish ``build(base, *change tables)`` on top of the current version in ``output_dir``.

    Each of ``state_tables`` is read from the store if present; ``data_dir`` only provides its
    initial state. If the same changes were already applied, the version they produced is returned
    and nothing is written. A job without ``change_tables`` is skipped only if it was the last to run.
    """
    store = open_output_store(spark, output_dir, job_name)
    run_hash = _digest(
        [job_name, *fingerprint(spark, data_dir, *change_tables), *parameters]
    )
    versions_desc = store.numbers()[::-1]
    for version in map(
        store.version, versions_desc if change_tables else versions_desc[:1]
    ):
        if version.labels.get("run") == run_hash:
            return version

    current = store.current()
    state_dfs = read_tables(
        spark, [store.root, *normalize_data_dirs(data_dir)], *state_tables
    )
    base = BaseSnapshot(current, dict(zip(state_tables, state_dfs, strict=True)))
    update = build(base, *read_tables(spark, data_dir, *change_tables))
    return store.publish(
        update.changes, {**update.labels, "run": run_hash}, built_on=base.number
    )


def _digest(idempotency_key: Sequence[Any]) -> str:
    return hashlib.sha256(json.dumps(idempotency_key, default=str).encode()).hexdigest()

"""Tests for atomic commits, version immutability and failure recovery in the table store."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from docketry.plans.outputs import run_job
from docketry.sources import store as store_module
from docketry.sources.store import Append, Empty, Replace, Store, Upsert
from docketry.sources.tables import (
    read_table,
    replace_cases,
    read_stored_cases,
    upsert_cases,
)
from tests.rows import case
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    values,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    def build(**entries):
        rows = [{"key": key, "value": value} for key, value in entries.items()]
        return make_df(spark, rows, "key string, value int")

    return build


@pytest.mark.parametrize(("chosen", "written"), [(None, "INT64"), ("INT96", "INT96")])
def test_timestamps_are_written_as_int64_unless_configured(
    spark, tmp_path, chosen, written
):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.outputTimestampType"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    change = Replace(make_df(session, [case(1)], "cases"))
    version = Store(session, str(tmp_path)).publish({"cases": change})
    assert_same_rows(version.table("cases"), [case(1)])
    schema = pq.ParquetFile(next(tmp_path.rglob("*.parquet"))).schema
    assert {
        column.physical_type for column in schema if column.name.endswith("_at")
    } == {written}
    assert session.conf.get(conf_key, None) == chosen


def test_all_write_modes_preserve_earlier_versions(store, pairs):
    names = ("replaced", "appended", "upserted", "emptied", "untouched")
    store.publish({name: Replace(pairs(a=1, b=1)) for name in names})
    updates_df = pairs(b=2, c=2)
    store.publish(
        {
            "replaced": Replace(updates_df),
            "appended": Append(updates_df),
            "upserted": Upsert(updates_df, ["key"]),
            "emptied": Empty(updates_df.schema),
        }
    )
    first, second = (
        {
            name: values(store.version(number).table(name), "key", "value")
            for name in names
        }
        for number in store.numbers()
    )
    assert first == dict.fromkeys(names, [("a", 1), ("b", 1)])
    assert second == {
        "replaced": [("b", 2), ("c", 2)],
        "appended": [("a", 1), ("b", 1), ("b", 2), ("c", 2)],
        "upserted": [("a", 1), ("b", 2), ("c", 2)],
        "emptied": [],
        "untouched": [("a", 1), ("b", 1)],
    }


def test_partial_write_is_not_committed_and_can_be_retried(store, pairs):
    store.publish({"left": Replace(pairs(a=1)), "right": Replace(pairs(a=1))})
    failing_df = store.spark.range(1).withColumn(
        "value", raise_error("stop").cast("int")
    )
    with pytest.raises(PySparkException):
        store.publish({"left": Replace(pairs(a=2)), "right": Replace(failing_df)})
    assert store.numbers() == [1]
    assert values(store.current().table("left"), "value") == [1]
    with pytest.raises(LookupError):
        store.version(2)

    retried = store.publish({"left": Replace(pairs(a=3))})
    assert (retried.number, values(retried.table("left"), "value")) == (2, [3])


def test_republishing_committed_version_is_noop(store, pairs, tmp_path):
    store.publish({"table": Replace(pairs(a=1))}, number=1)
    mtimes_before = get_file_mtimes(tmp_path)
    republished = store.publish({"table": Replace(pairs(a=2))}, number=1)
    assert values(republished.table("table"), "value") == [1]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_publish_rejects_non_consecutive_version_number(store, pairs):
    with pytest.raises(ValueError, match="cannot follow"):
        store.publish({"table": Replace(pairs(a=1))}, number=2)


def test_reader_sees_versions_published_after_first_read(store, pairs):
    reader = Store(store.spark, store.root)
    assert reader.current() is None
    for value in (1, 2):
        store.publish({"table": Replace(pairs(a=value))})
        assert values(reader.current().table("table"), "value") == [value]


def test_parts_are_compacted_when_max_parts_is_exceeded(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    for step in range(4):
        updates_df = pairs(**{"shared": step, f"own{step}": step})
        version = store.publish(
            {"state": Upsert(updates_df, ["key"]), "log": Append(updates_df)}
        )
        assert len(version.folders("state")) <= 2 and len(version.folders("log")) <= 2
    assert values(version.table("state"), "value") == [0, 1, 2, 3, 3]
    assert values(version.table("log"), "value") == [0, 0, 1, 1, 2, 2, 3, 3]


def test_small_upserts_are_compacted_without_rewriting_large_base(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    base_df = pairs(**{f"key{index}": 0 for index in range(5_000)})
    (base_dir,) = store.publish({"state": Replace(base_df)}).folders("state")
    for step in (1, 2):
        version = store.publish(
            {"state": Upsert(pairs(key7=step, **{f"new{step}": 9}), ["key"])}
        )
    assert version.folders("state")[:-1] == [base_dir]
    assert values(version.table("state"), "value") == [0] * 4_999 + [2, 9, 9]


def test_cases_round_trip_for_any_status_value(spark, store, awkward_dir):
    cases = read_table(spark, awkward_dir, "cases")
    version = store.publish({"cases": replace_cases(cases)})
    assert_same_rows(read_table(spark, store.root, "cases"), cases)
    for status in ("In Review", "In Review ", ""):
        assert_same_rows(
            read_stored_cases(version, status), cases.filter(col("status") == status)
        )


def test_status_filter_prunes_other_partitions(spark, store, tmp_path):
    cases = make_df(spark, [case(1), case(2, status="Closed")], "cases")
    version = store.publish({"cases": replace_cases(cases)})
    for path in tmp_path.rglob("status_folder=closed/*.parquet"):
        path.write_text("made-up damage that would fail any read")
    assert values(read_stored_cases(version, "New"), "id") == [1]


def test_upsert_moves_case_to_new_status_partition(spark, store):
    store.publish({"cases": replace_cases(make_df(spark, [case(1), case(2)], "cases"))})
    updates_df = make_df(spark, [case(1, status="Closed")], "cases")
    version = store.publish({"cases": upsert_cases(updates_df)})
    assert values(read_stored_cases(version, "New"), "id") == [2]
    assert values(read_stored_cases(version, "Closed"), "id") == [1]


def test_job_reruns_only_when_input_or_parameters_change(spark, store, tmp_path):
    def run(parameter):
        def build(cases):
            return {"cases": replace_cases(cases)}

        return run_job(spark, "copy", data_dir, ["cases"], store.root, build, parameter)

    data_dir = write_tables(tmp_path / "in", cases=[case(1)])
    assert [run("a").number, run("a").number, run("b").number] == [1, 1, 2]
    write_tables(tmp_path / "in", cases=[case(2)])
    assert values(read_stored_cases(run("b")), "id") == [2]


def test_job_rejects_input_dir_as_output_dir(spark, empty_dir):
    with pytest.raises(ValueError, match="must not be the input"):
        run_job(spark, "copy", empty_dir, ["cases"], f"{empty_dir}/", dict)

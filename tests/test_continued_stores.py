"""Tests that write jobs build incrementally on the store state from previous runs."""

import pytest

from docketry.plans.casework.cases import case_detail
from docketry.plans.operations.settings import apply_setting_patches
from docketry.sources.store import Store
from tests.rows import case, command, create, note, patch, setting
from tests.support import values, write_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_patches_accumulate_across_runs(spark, store, tmp_path):
    for seq, change in enumerate([{"enabled": True}, {"intensity": 4}]):
        settings = [setting("A")]
        patches = [patch(seq, "A", **change)]
        data_dir = write_tables(
            tmp_path / str(seq), control_settings=settings, setting_patches=patches
        )
        result = apply_setting_patches(spark, data_dir, store.root)
    assert values(result.filter("setting = 'A'"), "enabled", "intensity") == [(True, 4)]

"""Test per-stage caching in Python workers."""

import weakref
from types import SimpleNamespace

from pyspark import TaskContext

from docketry.llm.workers import kept_for_stage, clear_stale_stage_caches


class SelfReferencingTables:
    """Test double with a reference cycle, like the one an encoder's bound methods create."""

    def __init__(self):
        self.owner = self


def test_cache_is_reused_within_a_stage_and_freed_in_the_next(monkeypatch):
    def start_task(stage_id):
        monkeypatch.setattr(
            TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage_id)
        )
        clear_stale_stage_caches()

    get_tables = kept_for_stage(SelfReferencingTables)
    start_task(1)
    cached_ref = weakref.ref(get_tables())
    start_task(1)
    assert get_tables() is cached_ref()
    start_task(2)
    assert cached_ref() is None

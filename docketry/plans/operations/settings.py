"""Jobs for the services' control settings and their impact on traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.operators import scenarios, settings
from docketry.plans.outputs import run_incremental_job
from docketry.sources.store import Replace, Update
from docketry.sources.tables import BaseSnapshot, read_tables

SETTINGS_AND_PATCHES = ("control_settings", "setting_patches")
TRAFFIC_AND_SETTINGS = ("api_requests", *SETTINGS_AND_PATCHES)


def normalize_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized values and response code for each raw settings patch."""
    stored_settings, patches = read_tables(spark, data_dir, *SETTINGS_AND_PATCHES)
    normalized = settings.normalize_patches(patches, stored_settings)
    return normalized.select("seq", "setting", "enabled", "intensity", "code")


def apply_setting_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the patches and publish the resulting settings, quarantining rejected patches."""

    def build(base: BaseSnapshot, patches: DataFrame) -> Update:
        stored_settings = base.tables["control_settings"]
        rejected = settings.normalize_patches(patches, stored_settings).filter(
            col("code") != 200
        )
        changes = {
            "control_settings": Replace(
                settings.get_current_settings(stored_settings, patches)
            ),
            "quarantine": Replace(rejected.select(*patches.columns, "code")),
        }
        return Update(changes)

    state_tables = ["control_settings"]
    change_tables = ["setting_patches"]
    version = run_incremental_job(
        spark, "settings", data_dir, state_tables, change_tables, output_dir, build
    )
    return settings.with_standard_settings(version.table("control_settings"))


def setting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical state of each setting, with its validity interval."""
    return settings.setting_history(
        *read_tables(spark, data_dir, *SETTINGS_AND_PATCHES)
    )


def active_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault scenarios that are currently enabled, with their intensity."""
    return settings.active_scenarios(
        *read_tables(spark, data_dir, *SETTINGS_AND_PATCHES)
    )


def settings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the fault scenario settings as of its start time."""
    return scenarios.tag_requests(*read_tables(spark, data_dir, *TRAFFIC_AND_SETTINGS))


def scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fault scenario's impact on the failure rate and latency of each flow."""
    return scenarios.compute_scenario_impact(
        *read_tables(spark, data_dir, *TRAFFIC_AND_SETTINGS)
    )


def scenario_episodes(
    spark: SparkSession, data_dir: str, lead_in_minutes: int = 15
) -> DataFrame:
    """Compare traffic during and just before each period in which a fault scenario was enabled."""
    requests, stored_settings, patches = read_tables(
        spark, data_dir, *TRAFFIC_AND_SETTINGS
    )
    episodes = scenarios.find_episodes(stored_settings, patches)
    return scenarios.compare_episodes(
        requests, episodes, timedelta(minutes=lead_in_minutes)
    )


def rate_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual request rate with the target rate for each minute."""
    return scenarios.compare_rate_to_target(
        *read_tables(spark, data_dir, *TRAFFIC_AND_SETTINGS)
    )

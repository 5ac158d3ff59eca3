"""Derive current and point-in-time settings from the settings table and its patch log."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from docketry import domain
from docketry.distributed.measures import Lead, LastNonNull, RowNumber
from docketry.distributed.ordering import Ordering
from docketry.distributed.skew import HotKeys
from docketry.distributed.timeline import join_values_as_of
from docketry.functions.columns import (
    create_literal_df,
    explode_records,
    or_default,
    make_struct,
    translate,
)
from docketry.functions.payloads import (
    json_boolean,
    json_non_negative_long,
    with_json_object,
)
from docketry.sources.schemas import SETTING_COLUMNS

# Column name suffixes for the two fields of a setting.
SWITCH, LEVEL = "on", "level"
_FIELD_TYPES = {SWITCH: "boolean", LEVEL: "bigint"}

_PATCH_ORDER = ("ts", "seq")


def parse_patches(patches: DataFrame) -> DataFrame:
    """Parse ``enabled`` and ``intensity`` from each patch's payload, using null where unset.

    Only native JSON booleans and numbers are accepted. The load setting uses its own field names
    and is the only one whose intensity is capped. Also supports streaming DataFrames.
    """
    body = col("_body")
    is_load = col("setting") == domain.LOAD_SETTING
    raw_enabled = when(is_load, body["running"]).otherwise(body["enabled"])
    raw_intensity = when(is_load, body["rps"]).otherwise(body["intensity"])
    fields = make_struct(
        enabled=json_boolean(raw_enabled),
        intensity=json_non_negative_long(raw_intensity),
    )
    exceeds_max = is_load & (col("intensity") > domain.MAX_LOAD)
    return (
        with_json_object(
            patches, "_body", "payload", ["enabled", "intensity", "running", "rps"]
        )
        .select(*patches.columns, explode_records(fields))
        .withColumn(
            "intensity", when(exceeds_max, domain.MAX_LOAD).otherwise(col("intensity"))
        )
    )


def normalize_patches(patches: DataFrame, settings: DataFrame) -> DataFrame:
    """Deduplicate and parse patches, adding a ``code``: 200, 400 (no update), 404 (unknown key)."""
    known_keys = settings.select("setting", lit(True).alias("is_known"))
    status_code = (
        when(~_has_field_update(), 400).when(isnull("is_known"), 404).otherwise(200)
    )
    return (
        HotKeys.find(patches, "setting")
        .join(parse_patches(patches.distinct()), known_keys, "left", "seq")
        .withColumn("code", status_code)
        .drop("is_known")
    )


def get_latest_changes(parsed_patches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest patch per setting and field, regardless of duplicates or arrival order."""

    def latest_update(name: str) -> Column:
        return F.max(when(isnotnull(name), struct(*_PATCH_ORDER, name))).alias(
            f"last_{name}"
        )

    return (
        parsed_patches.filter(_has_field_update())
        .groupBy("setting")
        .agg(
            latest_update("enabled"),
            latest_update("intensity"),
            F.max("ts").alias("last_ts"),
            *extra_aggs,
        )
    )


def with_changes(
    settings: DataFrame, changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply ``get_latest_changes`` output to settings. An inner join keeps only changed rows."""
    merged_columns = {
        "enabled": coalesce("last_enabled.enabled", "enabled"),
        "intensity": coalesce("last_intensity.intensity", "intensity"),
        "updated_at": coalesce("last_ts", "updated_at"),
    }
    joined = settings.join(changes, "setting", how)
    return joined.withColumns(merged_columns).drop(
        "last_enabled", "last_intensity", "last_ts"
    )


def get_current_settings(settings: DataFrame, patches: DataFrame) -> DataFrame:
    """Return each setting with all patches applied and a count of its accepted ``patches``."""
    changes = get_latest_changes(
        parse_patches(patches.distinct()), count("*").alias("patches")
    )
    return with_changes(settings, changes).fillna({"patches": 0})


def with_standard_settings(current_settings: DataFrame) -> DataFrame:
    """Add standard settings missing from ``get_current_settings`` output as disabled at level 0."""
    defaults = create_literal_df(
        current_settings.sparkSession,
        (
            {"setting": name, "enabled": False, "intensity": 0, "patches": 0}
            for name in domain.INITIAL_SETTINGS
        ),
        "setting string, enabled boolean, intensity bigint, updated_at timestamp, patches bigint",
    )
    missing = defaults.join(current_settings, "setting", "left_anti")
    return current_settings.select(*SETTING_COLUMNS, "patches").unionByName(missing)


def active_scenarios(settings: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the fault scenarios enabled after all patches, with their intensity and its unit."""
    is_scenario = col("setting").isin(*domain.SCENARIOS)
    changes = get_latest_changes(parse_patches(patches.filter(is_scenario)))
    unit = translate("setting", domain.SCENARIO_UNITS)
    current_settings = with_changes(settings.filter(is_scenario), changes)
    return current_settings.filter("enabled").select(
        "setting", "intensity", unit.alias("unit")
    )


def setting_history(settings: DataFrame, patches: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: the stored row is version 0, and each accepted patch adds one."""
    # The stored row has no ts, so it sorts first. Unknown keys have none, so is_known stays null.
    initial = settings.withColumns(
        {"valid_from": col("updated_at"), "is_known": lit(True)}
    )
    changes = parse_patches(patches.distinct()).filter(_has_field_update())
    versions = Ordering.fit(patches, by=_PATCH_ORDER, within=["setting"]).scan(
        initial.unionByName(
            changes.withColumn("valid_from", col("ts")), allowMissingColumns=True
        ),
        line=RowNumber(),
        is_known=LastNonNull("is_known"),
        enabled=LastNonNull("enabled"),
        intensity=LastNonNull("intensity"),
        valid_to=Lead("valid_from"),
    )
    version = (col("line") - 1).alias("version")
    return versions.filter("is_known").select(
        "setting", version, "enabled", "intensity", "valid_from", "valid_to"
    )


def get_field_history(
    settings: DataFrame,
    patches: DataFrame,
    setting_names: Collection[str],
    fields: Collection[str],
) -> DataFrame:
    """Return every ``value`` assigned to the given ``fields`` of the named settings, as a bigint.

    Stored values have a null ``ts``, so they sort before values from patches.
    """
    is_selected = col("setting").isin(*setting_names)
    initial = settings.filter(is_selected).select("setting", "enabled", "intensity")
    field_values = {SWITCH: col("enabled").cast("bigint"), LEVEL: col("intensity")}
    per_field = explode_records(
        *(make_struct(field=field, value=field_values[field]) for field in fields)
    )
    return (
        parse_patches(patches.filter(is_selected).distinct())
        # Safe to broadcast: the settings table has at most one row per name.
        .join(broadcast(initial), "setting", "left_semi")
        .unionByName(initial, allowMissingColumns=True)
        .select("setting", *_PATCH_ORDER, per_field)
        .filter(isnotnull("value"))
    )


def settings_as_of(
    facts: DataFrame,
    settings: DataFrame,
    patches: DataFrame,
    prefixes: Mapping[str, str],
    fields: Collection[str] = (SWITCH, LEVEL),
    key: str = "ts",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the column ``<prefix>_<field>`` for each named setting, as of each fact's ``ts``.

    A patch applies from its own timestamp, inclusive. Settings missing from the table default to
    disabled at level 0. See ``join_values_as_of`` for ``key`` and ``like``.
    """
    column_name = concat_ws("_", translate("setting", prefixes), "field")
    updates = get_field_history(settings, patches, prefixes, fields).withColumn(
        "field", column_name
    )
    column_types = {
        f"{p}_{field}": _FIELD_TYPES[field]
        for p in prefixes.values()
        for field in fields
    }
    joined = join_values_as_of(facts, updates, list(column_types), key, like)
    return joined.withColumns(
        {name: or_default(name, 0).cast(column_types[name]) for name in column_types}
    )


def _has_field_update() -> Column:
    return isnotnull("enabled") | isnotnull("intensity")

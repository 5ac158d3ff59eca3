"""Deterministic seed data for a new store, and deterministic weighted assignment."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from docketry import domain
from docketry.functions.cases import case_number, is_terminal, sla_due
from docketry.functions.columns import create_literal_df
from docketry.functions.draws import draw, option_at, portable_draw, weighted_choice
from docketry.functions.times import DAY, timestamp_literal, add_micros
from docketry.sources.schemas import CASE_COLUMNS

_HISTORY_DURATION = 200 * DAY
_CASES_PER_TASK = 2_000_000

# Percentage of seeded cases in each status.
_STATUS_WEIGHTS = {
    "New": 15,
    "In Review": 27,
    "Pending Info": 15,
    "Approved": 15,
    "Denied": 10,
    "Closed": 18,
}

# Fictional names.
_FIRST_NAMES = (
    "Abrel Bexa Corvin Dalise Edrun Fenna Galt Hesper Ilvar Jorra "
    "Kestin Lumi Marrec Nessa Orlen Pavi Quillan Rusa Sefton Tavia"
).split()
_LAST_NAMES = (
    "Ashgrell Brindlow Carvesk Dunmarrow Elsworn Farrowick Glenhollis Harrask Ivenmoor Jaskerly "
    "Kolvane Lindrake Morwent Norrasby Oakhallen Pellacre Quarrend Rothmere Stavely Thornquell"
).split()
_OFFICER_NAMES = (
    "Aldwick Berrow Cresk Dovane Ennory Falmere Garrowby Holvik Inchley Jerrant Kestrow Lorne"
).split()


def generate_cases(
    spark: SparkSession, size: int, seed: int, as_of: datetime
) -> DataFrame:
    """Generate synthetic cases with ids 1 to ``size``, created in the 200 days before ``as_of``."""

    def random_int(bound: Column | int, salt: str) -> Column:
        return draw("id", bound, seed, salt)

    def random_choice(options: Sequence[str], salt: str) -> Column:
        return option_at(options, random_int(len(options), salt))

    num_partitions = max(spark.sparkContext.defaultParallelism, size // _CASES_PER_TASK)
    age = random_int(_HISTORY_DURATION, "age") + 1
    name = concat_ws(
        " ",
        random_choice(_FIRST_NAMES, "first name"),
        random_choice(_LAST_NAMES, "last name"),
    )
    base_cases = spark.range(1, size + 1, numPartitions=num_partitions).withColumns(
        {
            "case_number": case_number("id"),
            "citizen_name": name,
            "case_type": random_choice(domain.CASE_TYPES, "type"),
            "status": weighted_choice(_STATUS_WEIGHTS, random_int(100, "status")),
            "priority": random_choice(domain.PRIORITIES, "priority"),
            "created_at": add_micros(timestamp_literal(as_of), -age),
        }
    )
    officer = concat(lit("Officer "), random_choice(_OFFICER_NAMES, "officer"))
    cases = base_cases.withColumns(
        {
            "assigned_officer": when(col("status") != domain.INITIAL_STATUS, officer),
            "sla_due_date": sla_due(),
            "closed_at": when(
                is_terminal(), add_micros("created_at", random_int(age, "close"))
            ),
        }
    )
    updated_at = coalesce("closed_at", "created_at")
    return cases.withColumn("updated_at", updated_at).select(*CASE_COLUMNS)


def build_initial_settings(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Build the settings table for a new store."""
    rows = (
        {"setting": setting, "enabled": enabled, "intensity": level}
        for setting, (enabled, level) in domain.INITIAL_SETTINGS.items()
    )
    settings = create_literal_df(
        spark, rows, "setting string, enabled boolean, intensity bigint"
    )
    return settings.withColumn("updated_at", timestamp_literal(as_of))


def assign_weighted_labels(
    rows: DataFrame, key: str, weights: Mapping[str, int], seed: int, salt: str
) -> DataFrame:
    """Add a ``draw`` and a ``label`` sampled by weight. Both are deterministic per ``key``."""
    label = weighted_choice(weights, "draw")
    random_value = portable_draw(key, sum(weights.values()), seed, salt)
    return rows.withColumn("draw", random_value).withColumn("label", label)

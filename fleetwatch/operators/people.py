"""Tracker vitals by person: compared with their peers, and exported without telling whose they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.functions.readings import finite
from fleetwatch.functions.timeparts import MICROS_PER_DAY
from fleetwatch.operators.alerts import rows_below

VITAL_METRICS = {"heart_rate": "heart_rate", "systolic": "systolic", "diastolic": "diastolic", "temperature": "body_temperature"}


def birth_decade(year: Column) -> Column:
    return (year - F.pmod(year, F.lit(10))).cast("int")


def vitals_of_people(vitals: DataFrame, registry: DataFrame, patients: DataFrame) -> DataFrame:
    """Vitals with their device's owner, ``sex`` and ``birth_decade``; those of nobody are left out."""
    people = registry.select("device_id", "user_id").join(patients.select("user_id", "sex", birth_decade(F.col("birth_year")).alias("birth_decade")), "user_id")
    return vitals.join(people, "device_id")


def peer_comparison(vitals: DataFrame, registry: DataFrame, patients: DataFrame) -> DataFrame:
    """Where each person's usual value of a metric stands among people of the same sex and birth decade.

    ``typical`` is the middle one of the person's values, the lower of two. ``below`` and ``above`` are the
    shares of the ``peers``, the other people with such values, whose typical value is lower or higher; null
    without peers. People of unknown sex or birth year are left out.
    """
    values = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value")) for c, name in VITAL_METRICS.items()])
    own = vitals_of_people(vitals, registry, patients).where("sex is not null and birth_decade is not null").select(
        "user_id", "sex", "birth_decade", F.explode(values).alias("pair")
    ).select("user_id", "sex", "birth_decade", "pair.*").where(finite(F.col("value")))
    typical = materialize(own.groupBy("user_id", "metric", "sex", "birth_decade").agg(
        F.count("*").alias("readings"), F.expr("percentile_disc(0.5) within group (order by value)").alias("value")
    ), "typical")
    group = ["metric", "sex", "birth_decade"]
    ranked = rows_below(typical.groupBy(*group, "value").agg(F.count("*").alias("n")), group)
    peers = F.col("total") - 1
    share = lambda count: F.when(peers > 0, count / peers)
    return typical.join(ranked, [*group, "value"]).select(
        "user_id", "metric", "sex", "birth_decade", "readings", F.col("value").alias("typical"), peers.alias("peers"),
        share(F.col("lower")).alias("below"), share(F.col("total") - F.col("lower") - F.col("n")).alias("above"),
    )


def research_export(vitals: DataFrame, registry: DataFrame, patients: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Vitals under pseudonyms, with birth decade and sex where at least ``k`` exported people share both.

    A person's pseudonym and the 1 to 365 days by which their times are moved back follow from the ``secret``,
    so exports with the same one fit together, and nobody can work them out without it.
    """
    keyed = lambda use: F.sha2(F.concat(F.lit(f"{secret}:{use}:"), F.sha2(F.concat(F.lit(f"{secret}:{use}:"), F.col("user_id").cast("string")), 256)), 256)
    days = F.pmod(F.xxhash64(keyed("days")), F.lit(365)) + 1
    rows = vitals_of_people(vitals, registry, patients)
    people = rows.select("user_id", "birth_decade", "sex").distinct()
    groups = people.groupBy(F.col("birth_decade").alias("of_decade"), F.col("sex").alias("of_sex")).agg(F.count("*").alias("people"))
    alike = F.col("birth_decade").eqNullSafe(F.col("of_decade")) & F.col("sex").eqNullSafe(F.col("of_sex"))
    shown = people.join(groups, alike).select(
        "user_id", keyed("person").alias("person"), days.alias("days"),
        *[F.when(F.col("people") >= k, F.col(c)).alias(c) for c in ("birth_decade", "sex")],
    )
    moved = F.timestamp_micros(F.unix_micros("measured_at") - F.col("days") * MICROS_PER_DAY).alias("measured_at")
    return rows.drop("birth_decade", "sex").join(shown, "user_id").select(
        "person", "birth_decade", "sex", moved, "heart_rate", "systolic", "diastolic", "temperature"
    ).repartition("person").sortWithinPartitions("person", "measured_at")

"""Infer the unit of temperature values reported without one.

A small Gaussian naive-Bayes model learned with aggregations: per class (Celsius, Fahrenheit)
the mean and variance of the values, and a prior that is the organization's share of Fahrenheit
values, smoothed toward its state's share and the overall share. Organizations report in house
styles, so the prior carries most of the signal where value ranges overlap (20-30 degrees). The
model tables have one row per class, organization and state; predictions are joins and column
arithmetic on them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELSIUS, FAHRENHEIT = "deg C", "deg F"

# Pseudo-counts of the state prior inside an organization's prior, and of the overall prior
# inside a state's.
ORG_SMOOTHING = 20.0
STATE_SMOOTHING = 50.0


def known_unit_class(unit: Column) -> Column:
    """'F' for units that name degrees Fahrenheit, 'C' for Celsius, null otherwise."""
    u = F.lower(F.regexp_replace(unit, r"\s+", ""))
    return F.when(u.isin("degf", "f", "fahrenheit"), F.lit("F")).when(u.isin("degc", "c", "celsius"), F.lit("C"))


@dataclass
class UnitModel:
    classes: DataFrame  # one row: mean and variance of values per class, overall share of F
    orgs: DataFrame     # per org_id: rows, F rows, state
    states: DataFrame   # per state_code: rows, F rows


def fit(known: DataFrame) -> UnitModel:
    """Learn from rows with ``value``, ``cls`` ('C' or 'F'), ``org_id`` and ``state_code``."""
    is_f = F.col("cls") == "F"
    classes = known.agg(
        F.avg(F.when(~is_f, F.col("value"))).alias("mean_c"),
        F.var_pop(F.when(~is_f, F.col("value"))).alias("var_c"),
        F.avg(F.when(is_f, F.col("value"))).alias("mean_f"),
        F.var_pop(F.when(is_f, F.col("value"))).alias("var_f"),
        (F.count_if(is_f) / F.count(F.lit(1))).alias("p_f"),
    )
    states = known.groupBy("state_code").agg(F.count(F.lit(1)).alias("n_state"), F.count_if(is_f).alias("f_state"))
    orgs = known.groupBy("org_id").agg(F.count(F.lit(1)).alias("n_org"), F.count_if(is_f).alias("f_org"))
    return UnitModel(classes, orgs, states)


def _log_gauss(x: Column, mean: Column, var: Column) -> Column:
    v = F.greatest(var, F.lit(1e-6))
    return -F.lit(0.5) * F.log(F.lit(2 * math.pi) * v) - (x - mean) * (x - mean) / (F.lit(2.0) * v)


def predict(unknown: DataFrame, model: UnitModel) -> DataFrame:
    """Add ``p_fahrenheit`` and ``predicted_unit`` to rows with ``value``, ``org_id`` and
    ``state_code``. The model tables are one row per organization or state, so they are joined
    (and broadcast by adaptive execution when small) rather than collected."""
    # The class table is one row of five numbers; it enters the plan as literals.
    stats = model.classes.first().asDict()
    joined = unknown.join(model.states, "state_code", "left").join(model.orgs, "org_id", "left").withColumns(
        {k: F.lit(float(v) if v is not None else None).cast("double") for k, v in stats.items()}
    )
    state_prior = (F.coalesce("f_state", F.lit(0)) + F.lit(STATE_SMOOTHING) * F.col("p_f")) / (
        F.coalesce("n_state", F.lit(0)) + F.lit(STATE_SMOOTHING)
    )
    prior = (F.coalesce("f_org", F.lit(0)) + F.lit(ORG_SMOOTHING) * state_prior) / (
        F.coalesce("n_org", F.lit(0)) + F.lit(ORG_SMOOTHING)
    )
    prior = F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
    log_odds = (
        F.log(prior) - F.log(F.lit(1.0) - prior)
        + _log_gauss(F.col("value"), F.col("mean_f"), F.col("var_f"))
        - _log_gauss(F.col("value"), F.col("mean_c"), F.col("var_c"))
    )
    p_f = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.least(F.greatest(log_odds, F.lit(-700.0)), F.lit(700.0))))
    out = joined.withColumn("p_fahrenheit", p_f)
    return out.withColumn(
        "predicted_unit", F.when(F.col("p_fahrenheit") >= 0.5, F.lit(FAHRENHEIT)).otherwise(F.lit(CELSIUS))
    ).drop("mean_c", "var_c", "mean_f", "var_f", "p_f", "n_state", "f_state", "n_org", "f_org")

"""Unit harmonization as data: per-parameter rules folded into one projection.

A cleaner registry maps a parameter to either a :class:`ParameterRules` (built-in, evaluated as
``when`` chains inside one ``withColumns``, so no shuffle and no Python) or to a user function
from DataFrame to DataFrame, which runs on that parameter's rows only and is restacked by name.
Rows of unregistered parameters, and rows with no parameter, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaspark.operators.common import cut_lineage


@dataclass(frozen=True)
class UnitRule:
    """Rows whose unit matches get ``(value + offset) * factor`` and unit ``new_unit``.

    ``match`` is ``"equals"`` (exact, case-sensitive, any of ``patterns``) or ``"contains_ci"``
    (the unit contains any pattern, ignoring case). ``factor=None`` relabels without arithmetic.
    """

    patterns: tuple[str, ...]
    new_unit: str
    match: str = "equals"
    offset: float = 0.0
    factor: float | None = None

    def matches(self, unit: Column) -> Column:
        if self.match == "equals":
            return unit.isin(list(self.patterns))
        if self.match == "contains_ci":
            lowered = F.lower(unit)
            hit = None
            for p in self.patterns:
                term = F.contains(lowered, F.lit(p.lower()))
                hit = term if hit is None else hit | term
            return hit
        raise ValueError(f"unknown match kind {self.match!r}")

    def convert(self, value: Column) -> Column:
        if self.factor is None:
            return value
        return (value + F.lit(float(self.offset))) * F.lit(float(self.factor))


@dataclass(frozen=True)
class ParameterRules:
    """Unit rules of one parameter.

    ``borrow_limit_unit`` reads the detection limit's unit when the result has none, and keeps
    that borrowed unit when no rule matches. ``unitless="erase"`` instead nulls the value of a
    row that has a value but no unit (strict mode: a value whose unit is unknown is dropped).
    """

    parameter: str
    rules: tuple[UnitRule, ...] = field(default_factory=tuple)
    borrow_limit_unit: bool = False
    unitless: str = "keep"


# Degrees Fahrenheit to Celsius: (v - 32) * (5 / 9), for any unit containing 'deg F'.
TEMPERATURE_RULES = ParameterRules(
    "temperature",
    (UnitRule(("deg F",), "deg C", match="contains_ci", offset=-32.0, factor=5.0 / 9.0),),
)

# Conductivity to microsiemens per centimetre; unit names compare exactly.
CONDUCTIVITY_RULES = ParameterRules(
    "conductivity",
    (
        UnitRule(("mS/cm",), "uS/cm", factor=1000.0),
        UnitRule(("umho/cm", "uS/cm @25C", "uS/cm"), "uS/cm"),
    ),
    borrow_limit_unit=True,
)

# Strict conductivity rules: a value without a unit is erased.
CONDUCTIVITY_RULES_LITERAL = ParameterRules(
    "conductivity", CONDUCTIVITY_RULES.rules, borrow_limit_unit=False, unitless="erase"
)

# Micrograms per litre to milligrams per litre, for any unit containing 'ug/l'.
NITRATE_RULES = ParameterRules(
    "nitrate", (UnitRule(("ug/l",), "mg/L", match="contains_ci", factor=0.001),)
)

Cleaner = ParameterRules | Callable[[DataFrame], DataFrame]

DEFAULT_CLEANERS: dict[str, Cleaner] = {
    "temperature": TEMPERATURE_RULES,
    "conductivity": CONDUCTIVITY_RULES,
    "nitrate": NITRATE_RULES,
}


def rules_projection(rule_sets: list[ParameterRules], parameter: str = "parameter") -> dict[str, Column]:
    """``value`` and ``unit`` expressions applying every rule set in one pass."""
    value, unit, limit_unit = F.col("value"), F.col("unit"), F.col("limit_unit")
    new_value: Column | None = None
    new_unit: Column | None = None

    def add(cond: Column, v: Column, u: Column) -> None:
        nonlocal new_value, new_unit
        new_value = F.when(cond, v) if new_value is None else new_value.when(cond, v)
        new_unit = F.when(cond, u) if new_unit is None else new_unit.when(cond, u)

    for rs in rule_sets:
        applies = (F.col(parameter) == F.lit(rs.parameter)) & value.isNotNull()
        if rs.unitless == "erase":
            add(applies & unit.isNull(), F.lit(None).cast("double"), F.lit(None).cast("string"))
        effective = F.coalesce(unit, limit_unit) if rs.borrow_limit_unit else unit
        for rule in rs.rules:
            add(applies & F.coalesce(rule.matches(effective), F.lit(False)), rule.convert(value), F.lit(rule.new_unit))
        if rs.borrow_limit_unit:
            add(applies, value, effective)
    if new_value is None:
        return {}
    return {"value": new_value.otherwise(value), "unit": new_unit.otherwise(unit)}


def apply_cleaners(
    df: DataFrame,
    cleaners: dict[str, Cleaner] | None = None,
    unregistered: str = "pass",
    parameter: str = "parameter",
) -> DataFrame:
    """Run each parameter's cleaner on its rows; other rows pass through unchanged.

    ``unregistered="error"`` fails on rows whose parameter (null included) has no cleaner.
    """
    cleaners = DEFAULT_CLEANERS if cleaners is None else cleaners
    rule_sets = [c for c in cleaners.values() if isinstance(c, ParameterRules)]
    functions = {p: fn for p, fn in cleaners.items() if not isinstance(fn, ParameterRules)}
    out = df
    if unregistered == "error":
        known = list(cleaners)
        out = out.withColumn(
            parameter,
            F.when(
                F.col(parameter).isNull() | ~F.col(parameter).isin(known),
                F.raise_error(F.concat(F.lit("no unit cleaner for parameter "), F.coalesce(F.col(parameter), F.lit("NULL")))),
            ).otherwise(F.col(parameter)).cast("string"),
        )
    projection = rules_projection(rule_sets, parameter)
    if projection:
        out = out.withColumns(projection)
    if not functions:
        return out
    # Every cleaner reads these rows, so what led to them runs once.
    out = cut_lineage(out)
    columns = out.columns
    custom = F.col(parameter).isin(list(functions))
    parts = [out.where(~custom | F.col(parameter).isNull())]
    for p, fn in functions.items():
        cleaned = fn(out.where(F.col(parameter) == F.lit(p)))
        parts.append(cleaned.select(*columns))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def clean_temperature(df: DataFrame) -> DataFrame:
    return apply_cleaners(df, {"temperature": TEMPERATURE_RULES})


def clean_conductivity(df: DataFrame, literal: bool = False) -> DataFrame:
    return apply_cleaners(df, {"conductivity": CONDUCTIVITY_RULES_LITERAL if literal else CONDUCTIVITY_RULES})


def clean_nitrate(df: DataFrame) -> DataFrame:
    return apply_cleaners(df, {"nitrate": NITRATE_RULES})

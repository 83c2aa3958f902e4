"""Characteristic names: crosswalk groups, vocabulary checks and fuzzy suggestions."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaspark.operators.common import small_values

log = logging.getLogger(__name__)


def vocabulary_names(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.select("char_name").where(F.col("char_name").isNotNull()).distinct()


def _with_validity(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    valid = vocabulary_names(vocabulary).withColumn("is_valid", F.lit(True))
    return df.join(valid, "char_name", "left").withColumn("is_valid", F.coalesce("is_valid", F.lit(False)))


def warn_invalid(checked: DataFrame, what: str = "characteristic names") -> list[str]:
    """Log the names marked invalid (a configuration-sized list) and return them."""
    invalid = sorted(str(v) for v in small_values(checked.where(~F.col("is_valid")), "char_name"))
    if invalid:
        log.warning("%d %s are not in the vocabulary: %s", len(invalid), what, "; ".join(invalid))
    return invalid


def select_characteristics(crosswalk: DataFrame, vocabulary: DataFrame, groups: list[str]) -> DataFrame:
    """Distinct (parameter, char_name) of the chosen groups, with ``is_valid`` per name."""
    chosen = crosswalk.where(F.col("parameter").isin(groups)).select("parameter", "char_name").distinct()
    return _with_validity(chosen, vocabulary).select("parameter", "char_name", "is_valid")


def validate_characteristics(crosswalk: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every distinct crosswalk name, all groups, with ``is_valid``."""
    names = crosswalk.select("char_name").distinct()
    return _with_validity(names, vocabulary).select("char_name", "is_valid")


def valid_names(crosswalk: DataFrame, vocabulary: DataFrame, groups: list[str]) -> list[str]:
    """Names of the chosen groups that the vocabulary accepts (a configuration-sized list)."""
    selected = select_characteristics(crosswalk, vocabulary, groups).where("is_valid")
    return sorted(small_values(selected, "char_name"))


def group_names(crosswalk: DataFrame, groups: list[str]) -> list[str]:
    return sorted(small_values(crosswalk.where(F.col("parameter").isin(groups)).where(F.col("char_name").isNotNull()), "char_name"))


def ambiguous_crosswalk_names(crosswalk: DataFrame) -> DataFrame:
    """Names listed under two or more parameters, which would make mapping fail."""
    return (
        crosswalk.groupBy("char_name")
        .agg(F.array_sort(F.collect_set("parameter")).alias("parameters"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("parameters") >= 2)
    )


def edit_budget(term: str, per_chars: int = 10) -> int:
    """Edits allowed for a term: one per started ``per_chars`` characters."""
    return math.ceil(len(term) / per_chars)


def least_edits(text: Column, term: str) -> Column:
    """The fewest edits that turn some part of ``text`` into ``term``.

    One pass over the text carries, for each length of the term's beginning, the fewest edits between that beginning and a
    part that ends here. A part may start anywhere, so the empty beginning always costs nothing.
    """
    letters = F.array(*[F.lit(c) for c in term])

    def step(state: Column, letter: Column) -> Column:
        def extend(new: Column, wanted: Column) -> Column:
            n = F.size(new)
            changed = F.get(state["edits"], n - 1) + F.when(letter == wanted, 0).otherwise(1)
            return F.concat(new, F.array(F.least(changed, F.get(state["edits"], n) + 1, F.element_at(new, -1) + 1)))

        edits = F.aggregate(letters, F.array(F.lit(0)), extend)
        return F.struct(edits.alias("edits"), F.least(state["best"], F.element_at(edits, -1)).alias("best"))

    start = F.struct(F.array(*[F.lit(i) for i in range(len(term) + 1)]).alias("edits"), F.lit(len(term)).alias("best"))
    return F.aggregate(F.split(text, ""), start, step)["best"]


def similar_characteristics(
    crosswalk: DataFrame,
    vocabulary: DataFrame,
    groups: list[str],
    terms: dict[str, str] | None = None,
    max_edits: dict[str, int] | None = None,
) -> DataFrame:
    """Vocabulary names that approximately contain each group's term, ignoring case.

    A name matches a term with budget k when some part of the lower-cased name is within Levenshtein distance k of
    the lower-cased term. ``already_selected`` tells whether the name is already a crosswalk name of that parameter.
    """
    terms = terms or {g: g for g in groups}
    names = vocabulary_names(vocabulary)
    looked_for = F.array(*[
        F.struct(F.lit(parameter).alias("parameter"), F.lit((max_edits or {}).get(parameter, edit_budget(term))).alias("k"), least_edits(F.lower("char_name"), term.lower()).alias("edits"))
        for parameter, term in terms.items()
    ])
    matched = names.select("char_name", F.inline(looked_for)).where(F.col("edits") <= F.col("k")).select("parameter", "char_name")
    selected = crosswalk.select("parameter", "char_name").distinct().withColumn("already_selected", F.lit(True))
    return (
        matched.join(selected, ["parameter", "char_name"], "left")
        .withColumn("already_selected", F.coalesce("already_selected", F.lit(False)))
    )

"""Harmonization: type the raw results, attach parameters, flag missing results, deduplicate.

The order matters and is kept by :func:`harmonize`: blank markers are nulled before exact
deduplication, and units are converted after it, so two rows that differ only in how a unit
was spelled are not merged by the conversion.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.functions.text import BLANK_MARKERS, contains_any_ci, null_blank_markers, parse_number
from aquaspark.operators.duplicates import exact_dedup, flag_duplicates, unsigned_zeros
from aquaspark.schema import IDENTITY_COLUMNS, NUMERIC_COLUMNS, PROTECTED_TAIL, require_columns

log = logging.getLogger(__name__)

# Comment phrases that say no result was obtained, matched anywhere in the text, ignoring case.
MISSING_RESULT_PHRASES = [
    "analysis lost", "not analyzed", "not recorded", "not collected", "no measurement taken",
]

# Detection-condition phrase that marks a result as not reported.
NOT_REPORTED_PHRASE = "not reported"


def null_blanks(df: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Null exact blank markers in every string column; other columns are untouched."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(
        *[null_blank_markers(c, markers).alias(c) if c in string_cols else F.col(c) for c in df.columns]
    )


def format_columns(
    results: DataFrame,
    numeric_columns: list[str] | None = None,
    drop: list[str] | None = None,
    markers: list[str] | None = None,
) -> DataFrame:
    """Keep each numeric column's text in ``<name>_original``, null blank markers, parse numbers.

    Column order: identity columns, originals, numbers, the columns later steps read, then every
    other column in input order. Dropping a column a later step reads is refused; unknown names
    in ``drop`` are ignored.
    """
    numeric_columns = numeric_columns or NUMERIC_COLUMNS
    require_columns(results, IDENTITY_COLUMNS + numeric_columns, "results")
    originals = [f"{c}_original" for c in numeric_columns]
    protected = IDENTITY_COLUMNS + numeric_columns + originals + PROTECTED_TAIL
    refused = [c for c in (drop or []) if c in protected]
    if refused:
        raise ValueError(f"cannot drop columns that harmonization reads: {', '.join(refused)}")
    copied = results.select("*", *[F.col(c).alias(o) for c, o in zip(numeric_columns, originals)])
    blanked = null_blanks(copied, markers if markers is not None else BLANK_MARKERS)
    parsed = blanked.withColumns({c: parse_number(F.col(o)) for c, o in zip(numeric_columns, originals)})
    lead = IDENTITY_COLUMNS + originals + numeric_columns + [c for c in PROTECTED_TAIL if c in parsed.columns]
    rest = [c for c in results.columns if c not in lead and c not in (drop or [])]
    return parsed.select(*lead, *rest)


def group_crosswalk(crosswalk: DataFrame, groups: list[str] | None) -> DataFrame:
    """Distinct (char_name, parameter) rows of the chosen groups, one row per name.

    A name listed under several parameters keeps them all in ``parameters`` so that mapping can
    fail on it only when a result actually uses that name.
    """
    cw = crosswalk.select("parameter", "char_name").where(F.col("char_name").isNotNull())
    if groups is not None:
        cw = cw.where(F.col("parameter").isin(groups))
    return cw.groupBy("char_name").agg(F.array_sort(F.collect_set("parameter")).alias("parameters"))


def parameter_lookup(crosswalk: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """The crosswalk of the chosen groups, one row per name, ready to broadcast; build it once
    and reuse it across micro-batches or jobs."""
    return group_crosswalk(crosswalk, groups).withColumnRenamed("char_name", "__name")


def attach_parameters(df: DataFrame, lookup: DataFrame, name_column: str = "characteristic") -> DataFrame:
    """Add ``parameter`` from a :func:`parameter_lookup` table; null when unmapped, and a failure
    when a row's name is listed under two parameters."""
    joined = df.join(lookup, df[name_column] == lookup["__name"], "left")
    parameter = (
        F.when(
            F.size("parameters") > 1,
            F.raise_error(F.concat(
                F.lit("characteristic maps to several parameters: "), F.col(name_column),
                F.lit(" -> "), F.concat_ws(", ", "parameters"),
            )),
        )
        .otherwise(F.col("parameters")[0])
        .cast("string")
    )
    return joined.withColumn("parameter", parameter).drop("__name", "parameters")


def map_parameters(
    df: DataFrame,
    crosswalk: DataFrame,
    groups: list[str] | None = None,
    name_column: str = "characteristic",
) -> DataFrame:
    """Add ``parameter`` by exact name; null when unmapped.

    Fails when a row's name is listed under two parameters of the chosen groups, since the
    join would otherwise add rows.
    """
    return attach_parameters(df, parameter_lookup(crosswalk, groups), name_column)


def flag_missing_results(
    df: DataFrame, comment_phrases: list[str] | None = None, condition_phrase: str = NOT_REPORTED_PHRASE
) -> DataFrame:
    """Add ``flag_missing_result``: no value and no limit, a not-reported condition, or a comment
    saying no result was taken. Never null; no row is dropped."""
    phrases = MISSING_RESULT_PHRASES if comment_phrases is None else comment_phrases
    flag = (
        (F.col("value").isNull() & F.col("limit_value").isNull())
        | contains_any_ci("detection_condition", [condition_phrase])
        | contains_any_ci("comment_text", phrases)
    )
    return df.withColumn("flag_missing_result", F.coalesce(flag, F.lit(False)))


def dedup_report(df: DataFrame, by: str = "characteristic") -> DataFrame:
    """Per ``by`` value: input rows, rows left after exact deduplication and rows removed."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.groupBy(by).agg(
        F.sum("__copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("n_removed"),
    )


def harmonize(
    results: DataFrame,
    crosswalk: DataFrame,
    groups: list[str] | None = ("temperature", "conductivity"),
    cleaners=None,
    comment_phrases: list[str] | None = None,
    unregistered: str = "pass",
    keep_duplicates: bool = False,
) -> DataFrame:
    """Format columns, map parameters, flag missing results, remove exact copies, then convert units.

    ``keep_duplicates`` removes no row; ``flag_duplicated_row`` then marks those whose key repeats.
    """
    from aquaspark.operators.units import DEFAULT_CLEANERS, apply_cleaners

    # Formatting keeps every text, so rows are copies after it just if they are once blanks are null: the
    # work on numbers, parameters and flags is left to the rows that stay.
    # They stay null, so formatting needn't look for blanks again.
    formatted = format_columns(results) if keep_duplicates else unsigned_zeros(format_columns(exact_dedup(null_blanks(results)), markers=[]))
    mapped = map_parameters(formatted, crosswalk, list(groups) if groups is not None else None)
    flagged = flag_missing_results(mapped, comment_phrases)
    deduped = flag_duplicates(flagged, counted=formatted) if keep_duplicates else flagged
    return apply_cleaners(deduped, DEFAULT_CLEANERS if cleaners is None else cleaners, unregistered)

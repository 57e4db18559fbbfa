"""Pesticide-use jobs over ``usage_estimates`` and ``county_dictionary``; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import blanks_to_null
from starloom.operators import quality
from starloom.operators.profile import profile_columns
from starloom.plans import usage
from starloom.session import prepare, scratch_path
from starloom.sinks.files import load_replace, read_current
from starloom.sources.tables import Tables


def _t(spark: SparkSession, d: str) -> Tables:
    prepare(spark)
    return Tables(spark, d)


def blank_to_null_clean(spark, d):
    """Empty and white-space-only strings to NULL in every string column of the usage input."""
    return blanks_to_null(_t(spark, d).usage_estimates)


def check_types(spark, d):
    """Estimates must convert to decimal(18,5) after trimming spaces."""
    return quality.check_types(
        _t(spark, d).usage_estimates, "usage_estimates", {"low_est": usage.ESTIMATE_TYPE, "high_est": usage.ESTIMATE_TYPE}
    )


def input_profile(spark, d, tables=("song_records", "listen_log", "usage_estimates", "county_dictionary")):
    """Gaps, distinct values and text width of every column of the raw inputs."""
    t = _t(spark, d)
    return quality.union_reports([profile_columns(getattr(t, name), name) for name in tables])


def check_unique_key(spark, d):
    """Uniqueness of the snowflake's dimension keys, as the raw inputs would load them."""
    t = _t(spark, d)
    dictionary = t.county_dictionary
    return quality.union_reports(
        [
            quality.check_unique_key(dictionary, "counties", ["state_code", "county_code"], "counties_key"),
            quality.check_unique_key(
                dictionary.select("state_code", "state_name").distinct(), "states", ["state_code"], "states_key"
            ),
            quality.check_unique_key(
                usage.compound_key_repeats(t.usage_estimates), "compounds", ["compound_key"], "compounds_key"
            ),
        ]
    )


def dim_compounds(spark, d):
    """Compounds dimension: each distinct compound name once, ids in name order."""
    return usage.dim_compounds(_t(spark, d).usage_estimates)


def dim_states(spark, d):
    """States dimension: one name per state code, the most frequent one."""
    return usage.dim_states(_t(spark, d).county_dictionary)


def dim_counties(spark, d):
    """Counties dimension keyed by state and county code, ids in key order."""
    return usage.dim_counties(_t(spark, d).county_dictionary)


def usage_unresolved(spark, d):
    """Usage rows whose compound is missing or whose county is unknown, with the reason."""
    t = _t(spark, d)
    return usage.usage_unresolved(t.usage_estimates, t.county_dictionary)


def snowflake(spark: SparkSession, d: str, out: str | None = None) -> dict[str, DataFrame]:
    """Build the snowflake from the raw tables, write it, and return the written tables."""
    t = _t(spark, d)
    out = out or scratch_path(spark, "usage-snowflake")
    tables = usage.build_snowflake(t.usage_estimates, t.county_dictionary)
    for name, df in tables.items():
        load_replace(df, f"{out}/{name}")
    return {name: read_current(spark, f"{out}/{name}") for name in tables}


def usage_by_state_year(spark, d):
    """Totals by state, compound and year over the usage rows that resolve."""
    t = _t(spark, d)
    return usage.usage_by_state_year(usage.stage_usage(t.usage_estimates)[0], t.county_dictionary)


def usage_compound_trend(spark, d):
    """National totals per compound and year with the yearly change."""
    t = _t(spark, d)
    return usage.usage_compound_trend(usage.stage_usage(t.usage_estimates)[0], t.county_dictionary)


def usage_county_coverage(spark, d):
    """Share of each state's dictionary counties that report any use, per year."""
    t = _t(spark, d)
    return usage.usage_county_coverage(usage.stage_usage(t.usage_estimates)[0], t.county_dictionary)


def usage_top_counties(spark, d):
    """The ten counties with the highest estimated use of each compound and year."""
    t = _t(spark, d)
    return usage.usage_top_counties(usage.stage_usage(t.usage_estimates)[0], t.county_dictionary, 10)


def check_snowflake(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table has rows; compound, county and state keys are unique."""
    checks = [quality.check_not_empty(tables[n], n) for n in ("compounds", "states", "counties", "usage")]
    checks += [
        quality.check_unique_key(tables["compounds"], "compounds", ["compound_name"]),
        quality.check_unique_key(tables["counties"], "counties", ["state_code", "county_code"]),
        quality.check_unique_key(tables["states"], "states", ["state_code"]),
    ]
    return quality.union_reports(checks)

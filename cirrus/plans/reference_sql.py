"""Reference SQL (DuckDB dialect) for the models, used to test the Spark jobs.

Each ``<name>.sql`` file beside this module states what one model returns, written the plain
way (one window per station, no two-level tricks), over relations named like the tables and
models it reads. ``reference_sql(name)`` inlines the models it depends on as common table
expressions, so the result runs against the raw tables alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Models each reference query reads, besides the raw tables.
DEPENDENCIES: dict[str, list[str]] = {
    "daily_summary": ["daily_forecast"],
    "daily_trends": ["daily_summary"],
    "observation_history": ["current_observations_lineage"],
    "not_null_check": ["current_observations"],
    "accepted_range_check": ["current_observations"],
    "not_empty_string_check": ["daily_forecast"],
    "expression_is_true_check": ["daily_forecast"],
    "at_least_one_check": ["current_observations"],
    "not_constant_check": ["current_observations"],
    "unique_combination_check": ["current_observations"],
    "not_null_proportion_check": ["current_observations"],
    "equal_rowcount_check": ["current_observations", "observation_history"],
    "fewer_rows_than_check": ["daily_summary", "daily_forecast"],
    "sequential_values_check": ["daily_forecast"],
    "unpivot_observations": ["current_observations"],
    "pivot_sky_categories": ["current_observations"],
    "column_values_sky": ["current_observations"],
    "column_profile": ["current_observations"],
    "temperature_histogram": ["current_observations"],
    "latest_observation_per_station": ["observation_history"],
    "top_hottest_days": ["daily_summary"],
    "safe_arithmetic": ["daily_forecast"],
    "forecast_revisions": ["daily_forecast"],
    "forecast_pairs": ["daily_forecast_with_position", "current_observations"],
    "forecast_skill_by_lead": ["forecast_pairs"],
    "forecast_bias_correction": ["forecast_pairs"],
    "forecast_skill_by_station_month": ["forecast_pairs"],
    "station_attributes_asof": ["current_observations"],
    "legacy_observation_backfill": ["current_observations"],
}


@cache
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names that have a reference query."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDENCIES.get(name, []):
        _ordered_dependencies(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """Standalone DuckDB query for ``name`` over the raw tables."""
    deps = _ordered_dependencies(name, [])
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    body = "\n".join(line for line in _text(name).splitlines() if not line.lstrip().startswith("--"))
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"

"""DuckDB reference queries that compute each plan's expected result from the stored tables.

The queries use no streaming or skew mitigation, which makes them an independent check.
Where a plan returns an approximation, its reference query returns the exact value.
"""

from importlib.resources import files


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_plan_sql(plan_name: str) -> str:
    """Return a plan's reference query with the shared CTEs prepended."""
    sql_dir = files(__name__)
    cte_files = ("typed_feeds", "batches", "pairs", "records")
    shared_ctes = ",\n".join(
        (sql_dir / "shared" / f"{name}.sql").read_text("utf-8") for name in cte_files
    )
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{(sql_dir / f'{plan_name}.sql').read_text('utf-8')})"

"""What the plans compute, stated a second time in DuckDB SQL. The tests compare the two.

Each file is named after its plan and may use the views in ``shared_views.sql``.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_shared_views(query: str) -> str:
    """One self-contained statement over the stored tables."""
    return f"{_text(_SHARED_VIEWS)}SELECT * FROM (\n{query}\n)"


def get_plan_sql(plan: str) -> str:
    """The statement for the named plan."""
    return with_shared_views(_text(plan))


def list_sql_plans() -> list[str]:
    """The names of the plans that have a statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
        - {_SHARED_VIEWS}
    )

"""The results of the queries, restated in plain DuckDB SQL over views named like the tables.

The statements are written to be obviously right, not fast, and the tests compare the queries with
them. Each ``<query>.sql`` may use the definitions in ``_shared.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """The queries that have a statement."""
    stems = [
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    ]
    return sorted(stem for stem in stems if not stem.startswith("_"))


def load_query(name: str) -> str:
    """One self-contained SELECT."""
    shared, query = (
        (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("_shared", name)
    )
    return f"{shared}\nSELECT * FROM (\n{query})"

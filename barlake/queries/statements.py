"""Reference queries in plain DuckDB SQL, used to independently verify the Spark results.

``sql/NAME.sql`` implements the query ``NAME``. It can reference the raw tables, which are
registered as views of the same name, and the CTEs defined in ``sql/layers.sql``.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_LAYERS_SQL_NAME = "layers"


def prepend_layer_ctes(select: str) -> str:
    """Build a complete SQL statement by prepending the layer CTEs to ``select``."""
    return f"{_read_sql(_LAYERS_SQL_NAME)}\nSELECT * FROM (\n{select}\n)"


def load_statements() -> dict[str, str]:
    """Load the complete statement for each query with a SQL reference, keyed by query name."""
    names = sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return {
        name: prepend_layer_ctes(_read_sql(name))
        for name in names
        if name != _LAYERS_SQL_NAME
    }


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

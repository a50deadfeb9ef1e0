"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are stored next to the jobs, one per file. They ignore scalability and share no code
with the jobs, making them an independent check: the tests compare every job with its statement.
"""

from importlib.resources import files

_FOLDERS = ("plans", "streaming")


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_shared_views(file.read_text())
        for folder in _FOLDERS
        for file in sorted(files("firmroll").joinpath(folder, "sql").iterdir(), key=str)
        if not file.name.startswith("_")
    }


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions, such as ``gold`` and ``attempts``, to a query."""
    views = files("firmroll").joinpath("plans", "sql", "_shared_views.sql").read_text()
    return f"{views}SELECT * FROM (\n{query})"

"""Reference implementations of selected queries in plain DuckDB SQL, not designed to scale."""

from importlib.resources import files

_SQL_DIR = files("firmroll.llm").joinpath("sql")

DEDUPLICATED_LINES = _SQL_DIR.joinpath("deduplicated_lines.sql").read_text()
NEAR_DUPLICATE_GROUPS = _SQL_DIR.joinpath("near_duplicate_groups.sql").read_text()

# Covers exact matches only and omits the query's last column.
BENCHMARK_OVERLAP = _SQL_DIR.joinpath("benchmark_overlap.sql").read_text()

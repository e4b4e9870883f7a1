"""What each query returns, stated as plain DuckDB SQL over the stored tables.

The statements lie in a `sql` folder beside the code that they define, and the tests compare the
two. A first line `-- uses: a, b as c` makes other definitions available as tables `a` and `c`.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def load_sql_definition(name: str) -> str:
    """The named definition as one statement that includes all it uses."""
    parts: dict[str, str] = {}
    _collect_dependencies(name, parts)
    tables = ",\n".join(f"{table} AS (\n{text})" for table, text in parts.items())
    return f"WITH {tables}\nSELECT * FROM {name}"


def _collect_dependencies(use: str, parts: dict[str, str]) -> None:
    name, _, alias = use.partition(" as ")
    candidates = (
        package / "sql" / f"{name}.sql" for package in files(__package__).iterdir()
    )
    found = next((path for path in candidates if path.is_file()), None)
    if found is None:
        raise KeyError(f"There is no SQL definition named {name}.")
    text = found.read_text(encoding="utf-8")
    if text.startswith(_USES_PREFIX):
        header, text = text.split("\n", 1)
        for used in header.removeprefix(_USES_PREFIX).split(","):
            _collect_dependencies(used.strip(), parts)
    parts.setdefault(alias or name, text)

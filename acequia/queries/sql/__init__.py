"""Reference SQL implementations of the queries, in the DuckDB dialect.

The statements favour clarity over speed and share no code with the Spark jobs, which are tested
against them. A `$name` placeholder expands to the contents of `name.sql`, here or in `parts`.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of all top-level statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a statement over the standard tables, recursively expanding its placeholders."""
    folder = _SQL_DIR if name in names() else _SQL_DIR / "parts"
    template = Template((folder / f"{name}.sql").read_text(encoding="utf-8"))
    return template.safe_substitute(
        {part: f"(\n{load_statement(part)})" for part in template.get_identifiers()}
    )

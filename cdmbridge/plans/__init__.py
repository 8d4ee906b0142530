"""The conversion: each module holds DataFrame-in, DataFrame-out functions.

Beside some modules lie ``.sql`` files: the same result stated in plain SQL over the
source tables, used by the tests as an independent statement of what a job returns.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL statement ``<name>.sql`` kept beside the plans.

    A statement may use another one as a subquery by writing ``{{other}}``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + "(" + sql_statement(text[start + 2:end].strip()) + ")" + text[end + 2:]
    return text


def sql_statement_names() -> list[str]:
    """Names of all SQL statements kept beside the plans."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

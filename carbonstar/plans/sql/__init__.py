"""Reference SQL for the reports, as an independent statement of each result.

Each `<report>.sql` file is one SELECT over the typed tables `fact`, `staff`,
`trip`, `item` and `day` that `typed_star.sql` defines from the raw tables
(emission_fact, personnel, mission, materiel, calendar). The SQL is written
for DuckDB and used by the tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources

LISTED_OFFICES_SQL = "('LOSANGELES', 'PARIS', 'LONDON', 'NEWYORK', 'SHANGHAI', 'BERLIN')"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "typed_star.sql"
    )


def over_typed_star(body: str) -> str:
    """A SELECT over the typed tables, made into a complete statement."""
    body = body.strip().rstrip(";").replace("{LISTED_OFFICES}", LISTED_OFFICES_SQL)
    if "{DESTINATION_TYPOS}" in body:
        body = body.replace("{DESTINATION_TYPOS}", _read("destination_typos"))
    return f"{_read('typed_star').strip()}\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql(name: str) -> str:
    """The complete statement for one report: typed tables, then the report."""
    return over_typed_star(_read(name))

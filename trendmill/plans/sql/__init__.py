"""Reference SQL implementations of the built-in jobs (DuckDB dialect).

The queries prioritize clarity and correctness over scalability, and the tests compare each job's
output with its query. Each file declares the files it depends on in ``-- uses:`` lines.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    lines = re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            [*(n for dep in direct_deps for n in _resolve_dependencies(dep)), name]
        )
    )


def statement(name: str, **overrides: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs.

    ``overrides`` maps a table or dependency name to the SQL file that replaces it.
    """
    ctes, required_files = {}, _resolve_dependencies(name)
    overridden_tables = [table for table in overrides if table not in required_files]
    for cte_name in [*overridden_tables, *required_files]:
        *deps, source = _resolve_dependencies(overrides.get(cte_name, cte_name))
        ctes |= {dep: _read_sql(dep) for dep in deps if dep not in ctes}
        ctes[cte_name] = _read_sql(source)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"

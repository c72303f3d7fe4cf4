"""Reference SQL definitions of the queries, in the DuckDB dialect.

They favour straightforward formulations, such as self-joins, over fast ones, which makes them an
independent check on the Spark code. A SQL file may reference another by name as if it were a table.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")
_LATER_INPUT_PATTERN = re.compile(r"\b(?=(?:chain_documents|warrant_positions)\b)")

# Maps each post-load layer name to its `build_definition_sql` arguments.
_AFTER_LOAD = {
    "loaded_dashboard": ("dashboard", "chain_load"),
    "merged_facts": ("contract_facts", "chain_stream_ingest"),
    "merged_snapshot": ("daily_snapshot", "chain_stream_ingest"),
    "mended_facts": ("contract_facts", "mended_chain"),
    "mended_snapshot": ("daily_snapshot", "mended_chain"),
    "later_entries": ("chain_flatten", None, True),
    "later_readable_documents": ("readable_documents", None, True),
    "twice_loaded_chain": ("chain_load", "chain_load", True),
    "twice_loaded_dashboard": ("dashboard", "twice_loaded_chain", True),
}


def has_definition(name: str) -> bool:
    return (_FOLDER / f"{name}.sql").is_file()


def build_definition_sql(
    name: str, chain: str | None = None, use_later_inputs: bool = False
) -> str:
    """Build a single SQL statement over the input tables, with dependencies inlined as CTEs.

    If `chain` is given, that query supplies the daily chain. If `use_later_inputs` is set, the
    statement reads the second batch of documents and the second run's positions.
    """
    ctes = {"occ_decode": build_definition_sql(chain)} if chain else {}

    def add_cte(cte_name: str) -> None:
        if cte_name in _AFTER_LOAD:
            ctes[cte_name] = build_definition_sql(*_AFTER_LOAD[cte_name])
        elif cte_name not in ctes and has_definition(cte_name):
            sql = (_FOLDER / f"{cte_name}.sql").read_text()
            for dependency in _TABLE_NAME.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = (
                _LATER_INPUT_PATTERN.sub("later_", sql) if use_later_inputs else sql
            )

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"

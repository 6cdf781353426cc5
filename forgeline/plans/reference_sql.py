"""DuckDB SQL that states the expected rows of some queries.

Each ``sql/<name>.sql`` file computes one result over views named after the
raw tables (``readings``, ``delivered_readings``, ...), written with plain
run-wide windows and independently of the Spark plans, so that tests can
compare the two.  Files that use the shared sample and kinematics steps get
``sql/kinematics_chain.fragment.sql`` prepended as common table
expressions.  ``<query>.sql`` states every column of a query;
``<query>_values.sql`` states all but its audit stamp and content keys.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CHAIN = "kinematics_chain.fragment"


DEFAULT_SOURCE = ("source_readings AS (SELECT time, value, field, robot_id, run_uuid, sensor_type "
                  "FROM readings)")


def _split_source(body: str) -> tuple[str, str]:
    """A leading ``WITH source_readings AS (...)`` CTE, and the rest."""
    head = body.lstrip()
    if not head.upper().startswith("WITH SOURCE_READINGS AS ("):
        return DEFAULT_SOURCE, body
    start = head.index("(")
    depth = 0
    for i in range(start, len(head)):
        depth += {"(": 1, ")": -1}.get(head[i], 0)
        if depth == 0:
            rest = head[i + 1:].lstrip()
            rest = rest[1:].lstrip() if rest.startswith(",") else rest
            return head[len("WITH "):i + 1], ("WITH " + rest) if not rest.upper().startswith("SELECT") else rest
    raise ValueError("unbalanced source_readings definition")


def _compose(body: str) -> str:
    chain = (SQL_DIR / f"{CHAIN}.sql").read_text()
    lines = [ln for ln in chain.splitlines() if not ln.startswith("--")]
    source, body = _split_source(body)
    prefix = "WITH " + source + ",\n" + "\n".join(lines)
    head = body.lstrip()
    if head[:4].upper() == "WITH":
        return prefix + ",\n" + head[4:].lstrip()
    return prefix + "\n" + body


def reference_sql(partial: bool = False) -> dict[str, str]:
    """Name -> SQL; with ``partial`` also the ``*_values`` statements."""
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        name = p.stem
        if name.endswith(".fragment"):
            continue
        if name.endswith("_values") and not partial:
            continue
        out[name] = _compose(p.read_text())
    return out

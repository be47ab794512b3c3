"""Reference SQL by job name.

The statements live beside the code they check (``operators/sql.py``,
``plans/sql.py``, ``sources/sql.py``); this module only names them.
"""

from __future__ import annotations

from lethe.operators import sql as op_sql
from lethe.plans import sql as plan_sql
from lethe.sources import sql as src_sql


def oracle_queries() -> dict[str, str]:
    """Map of job name to its DuckDB statement over the stored tables.

    A constant ``<JOB>_SQL`` states the result of the job ``lethe.jobs.<job>``.
    """
    from lethe import jobs

    out = {}
    for module in (op_sql, plan_sql, src_sql):
        for name, value in vars(module).items():
            job = name[: -len("_SQL")].lower()
            if name.endswith("_SQL") and isinstance(value, str) and callable(getattr(jobs, job, None)):
                out[job] = value
    return out

"""Reference SQL (DuckDB dialect) that states what some queries return.

``<query>.sql`` holds the final SELECT of one query; it may read the common
table expressions of ``silver_first_load.sql`` and ``gold_star.sql``, which
describe the silver and gold layers after a first load, and the tables of
``GIVEN_TABLES``. Tests run this SQL over the source tables registered as views
and compare it with the Spark result.
"""

from __future__ import annotations

import re
from importlib import resources

#: Tables that the SQL takes as they are. They have tests on rows built by hand instead.
GIVEN_TABLES = ("dim_client_account", "ref_client_account", "dim_doctor", "ref_doctor", "agg_promo_effect_monthly")


def _statement(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip().rstrip(";,")

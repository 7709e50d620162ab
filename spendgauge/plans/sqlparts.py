"""Shared fragments of the reference SQL that tests run on DuckDB.

Each job module keeps, next to its Spark code, a SQL statement stating what
the job returns over the raw tables.  The statements run on DuckDB in the
test suite and are compared with the Spark results.  These fragments are the
parts every statement shares.
"""


def num(expr: str) -> str:
    """number(x): trimmed text read as a decimal rounded half up to ten places."""
    return f"TRY_CAST(trim({expr}, ' ') AS DECIMAL(28,10))"


def reports_cte(table: str, name: str = "rep") -> str:
    """Every period's report: the rows of its earliest delivery."""
    return (f"{name} AS (SELECT t.* FROM {table} t JOIN "
            f"(SELECT period_id AS _p, min(delivered_at) AS _d FROM {table} GROUP BY period_id) f "
            f"ON t.period_id = f._p AND t.delivered_at = f._d)")


def current_report_cte(table: str, name: str = "rep", rank: int = 0) -> str:
    """The report of the rank-th greatest period (0 = current)."""
    return (f"{name} AS (SELECT t.* FROM {table} t JOIN "
            f"(SELECT period_id AS _p, min(delivered_at) AS _d FROM {table} "
            f"WHERE period_id = (SELECT DISTINCT period_id FROM {table} WHERE period_id IS NOT NULL "
            f"ORDER BY period_id DESC LIMIT 1 OFFSET {rank}) GROUP BY period_id) f "
            f"ON t.period_id = f._p AND t.delivered_at = f._d)")


def components_cte(source: str, name: str = "comp", keep: str = "*") -> str:
    """Five (usage_type, amount, cost) rows per allocation row."""
    zero = "CAST(0 AS DECIMAL(28,10))"
    branches = [
        ("cpu", num('"cpuEfficiency"'), num('"cpuCost"')),
        ("ram", num('"ramEfficiency"'), num('"ramCost"')),
        ("network", zero, num('"networkCost"')),
        ("load_balancer", zero, num('"loadBalancerCost"')),
        ("pv", zero, num('"pvCost"')),
    ]
    union = " UNION ALL ".join(
        f"SELECT {keep}, '{u}' AS usage_type, {a} AS amount, {c} AS cost FROM {source}"
        for u, a, c in branches)
    return f"{name} AS ({union})"


def row_positive_cost() -> str:
    parts = [f"CASE WHEN {num(c)} > 0 THEN {num(c)} ELSE 0 END"
             for c in ('"cpuCost"', '"ramCost"', '"networkCost"', '"loadBalancerCost"', '"pvCost"')]
    return "(" + " + ".join(parts) + ")"


def valid_id(expr: str) -> str:
    """A well-formed period id: two '-' parts, the second a real 14-digit UTC time."""
    second = f"split_part({expr}, '-', 2)"
    return (f"(len(string_split({expr}, '-')) = 2 AND length({second}) = 14 "
            f"AND regexp_full_match({second}, '[0-9]{{14}}') "
            f"AND try_strptime({second}, '%Y%m%d%H%M%S') IS NOT NULL)")


def report_key_id(expr: str) -> str:
    return f"regexp_extract({expr}, '([^/]*)\\.csv$', 1)"


def ledger_time(expr: str) -> str:
    """Usable ledger time: RFC 3339 kept to microseconds, not Go's zero time."""
    parsed = (f"try_strptime(regexp_replace({expr}, '(\\.[0-9]{{6}})[0-9]+', '\\1'), "
              f"['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])")
    return (f"(CASE WHEN {parsed}::TIMESTAMPTZ <> TIMESTAMPTZ '0001-01-01 00:00:00+00' "
            f"THEN {parsed}::TIMESTAMPTZ END)")

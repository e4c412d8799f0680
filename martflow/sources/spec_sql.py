"""Shared subqueries for the DuckDB reference SQL that defines each query's expected results."""

from collections.abc import Iterable


def latest_revision_sql(table: str, id_column: str, predicate: str = "true") -> str:
    return f"""(SELECT * FROM {table} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY revision DESC) = 1)"""


def days(start: str, end: str) -> str:
    return f"""(SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))
        AS DATE) AS day)"""


def union_all_sql(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


CURRENT_CUSTOMERS = latest_revision_sql("raw_customers", "customer_id")
CURRENT_ORDERS = latest_revision_sql("raw_orders", "order_id")
CURRENT_PRODUCTS = latest_revision_sql("raw_products", "product_id")
DISTINCT_PAYMENTS = "(SELECT DISTINCT * FROM raw_payments)"
DISTINCT_CALLS = "(SELECT DISTINCT * FROM query_calls)"
DISTINCT_POLLS = "(SELECT DISTINCT * FROM job_polls)"
DISTINCT_TASKS = "(SELECT DISTINCT * FROM task_runs)"

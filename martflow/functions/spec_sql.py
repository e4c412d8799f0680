"""SQL expressions shared by the DuckDB reference queries."""


def cleaned(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def code(expr: str) -> str:
    return f"upper({cleaned(expr)})"


def code_or_unknown(expr: str) -> str:
    return f"coalesce({code(expr)}, 'UNKNOWN')"


def money(total: str) -> str:
    return f"CAST(coalesce({total}, 0) AS DECIMAL(22, 2))"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def launch_day(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
        AND {expr} NOT LIKE '%0000' THEN CAST(try_strptime({expr}, '%d-%m-%Y') AS DATE) END"""


def json_object(expr: str) -> str:
    return f"""CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT'
        THEN TRY_CAST({expr} AS JSON) END"""


def json_string(expr: str, path: str) -> str:
    return f"""CASE WHEN json_type({expr}, '{path}') = 'VARCHAR'
        THEN json_extract_string({expr}, '{path}') END"""


def json_kind(expr: str) -> str:
    return f"""CASE json_type({expr}) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type({expr})) END"""


def percentile(expr: str, percent: int) -> str:
    """Return SQL for the nearest-rank percentile of the non-null values."""
    return f"list_sort(list({expr}))[(count({expr}) * {percent} + 99) // 100]"

"""Generators for small edge-case tables. All data is synthetic, including the malformed text.

Keys are skewed, with one hot value in about a third of the rows. Timestamps fall on and around the
boundaries that the jobs use, rows are duplicated, and every nullable column contains nulls.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import params

TIME_BOUNDARIES = [
    datetime.fromisoformat(f"2026-{text}")
    for text in (
        "01-01",
        "01-30",
        "02-01",
        "02-03",
        "02-15",
        "03-01",
        "03-04 12:00",
        "03-15",
    )
] + [datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 31), datetime(2026, 4, 1)]
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, -1e-6, 1e-6, 1.5, 300, -300, 600, 900, 604_800)
]
EDGE_CASE_TIMES = [
    None,
    None,
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2025, 12, 28),
]
EDGE_CASE_TIMES += [datetime(2, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
MAX_INT = 2**31 - 1
AMOUNTS = [None, *map(Decimal, ("5", "5", "5", "10", "0", "-2.5", "9999999999.99"))]
CODES = [
    None,
    "",
    "  ",
    "retail",
    " Retail ",
    "café",
    "\tretail",
    "\u00a0staff",
    "all",
    "unknown",
]
DATE_TEXTS = [
    "04-03-2026",
    "03-04-2026",
    "01-02-2026",
    "31-02-2026",
    "4-3-2026",
    "04-03-2026\n",
]
DATE_TEXTS += [""]
NON_OBJECT_JSON = ["", " ", "null", "[{}]", '"{}"']
NON_OBJECT_JSON += ["{", "{} junk", "{}{}", "{},1]", "{'a':1}", "<html>"]
ERROR_VALUES = [None, False, 0, 0.0, -0.0, "", [], {}] * 3 + [
    *("0", "false", " ", [None], True, 1.5, 1e-9, "disk 7 is full"),
    *(
        {"code": c, "message": "no table a.b"}
        for c in ("X", " x ", "", 7, None, "é", "A", "b")
    ),
]
SCHEMA_NAMES = ("a", "A", "b ", 1, None)
EVENTS = [
    None,
    1,
    "row",
    ["row"],
    {},
    {"event": "Row"},
    {"event": "row "},
    {"event": ["row"]},
] + [
    {"event": "row", "data": data}
    for data in (
        None,
        "a",
        {"event": "row"},
        *({"schema_name": name} for name in SCHEMA_NAMES),
    )
]
SAVED_QUERY_TEXTS = {
    "reload": "INSERT OVERWRITE marts.mart_orders SELECT {{launch_date}}",
    "lookup": "SELECT * FROM catalog_entries WHERE table_name = {{ tableName }} -- {{tableName}}",
    "floor": "SELECT count(*) AS n FROM raw_orders WHERE total > CAST({{floor}} AS INT);",
    "plain": "SELECT '{not a placeholder}' AS text",
    "gone": "SELECT * FROM no_such_table",
    "draft": None,
}


class RandomDataGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def key(self, n_keys):
        return 1 if self.random() < 1 / 3 else self.randint(2, n_keys)

    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def moment(self):
        return self.choice(TIME_BOUNDARIES) + self.choice(TIME_OFFSETS)

    def any_moment(self):
        return self.choice(EDGE_CASE_TIMES) if self.random() < 0.15 else self.moment()

    def some(self, values, max_size):
        return self.choices(values, k=self.randint(0, max_size))

    def members(self, **fields):
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def json_text(self, value):
        if self.random() < 0.12:
            return self.choice(NON_OBJECT_JSON)
        return self.one_of("", " \n") + json.dumps(
            value, ensure_ascii=self.random() < 0.5
        )

    def revisions(self, id_column, n_ids):
        for record_id in range(1, n_ids + 1):
            n_revisions = n_ids if record_id == 1 else self.randint(1, 4)
            for revision in self.sample(range(n_revisions + 2), n_revisions):
                timestamps = {"updated_at": self.moment(), "ingested_at": self.moment()}
                yield {id_column: record_id, "revision": revision, **timestamps}

    def with_copies(self, rows):
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 5)
        )
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed):
    rng = RandomDataGenerator(seed)
    return {
        "raw_orders": rng.with_copies(
            [_generate_order(rng, r) for r in rng.revisions("order_id", 200)]
        ),
        "raw_customers": rng.with_copies(
            [_generate_customer(rng, row) for row in rng.revisions("customer_id", 80)]
        ),
        "raw_products": rng.with_copies(
            [_generate_product(rng, row) for row in rng.revisions("product_id", 60)]
        ),
        "raw_payments": rng.with_copies(
            [_generate_payment(rng, i) for i in range(800)]
        ),
        "landed_lines": [_generate_feed_line(rng, i) for i in range(800)],
        "catalog_entries": [_generate_catalog_entry(rng, i) for i in range(1200)],
        "saved_queries": [
            {"sql_query_id": k, "sql_text": text}
            for k, text in SAVED_QUERY_TEXTS.items()
        ],
        "workflow_runs": [_generate_run(rng, i) for i in range(1, 200)],
        "query_calls": rng.with_copies([_generate_call(rng, i) for i in range(1500)]),
        "job_polls": rng.with_copies(
            [row for job in range(1, 80) for row in _generate_polls(rng, job)]
        ),
        "task_runs": rng.with_copies(
            [row for run in range(1, 50) for row in _generate_tasks(rng, run)]
        ),
    }


def _generate_order(rng, revision):
    return revision | {
        "customer_id": rng.maybe(rng.key(90)),
        "order_status": rng.one_of(None, "", "new", " Cancelled"),
        "sales_channel": rng.choice(CODES),
        "total": rng.choice(AMOUNTS),
        "ordered_at": rng.any_moment(),
        "note": rng.one_of(None, "", "two\nlines", "😀" * 3000),
    }


def _generate_customer(rng, revision):
    cust_id = revision["customer_id"]
    email = f"{cust_id // 2}@example.com"
    return revision | {
        "customer_name": rng.one_of(None, "", " Ann ", "Юля  Б"),
        "email": rng.one_of(" ", *[f" É{email}", f"é{email}"] * 6),
        "phone": rng.one_of(
            None, "n/a", "000-0000", *[f"+1 ({(cust_id + 1) // 2}) ٣"] * 12
        ),
        "segment": rng.choice(CODES),
        "is_deleted": rng.one_of(True, None, *[False] * 10),
    }


def _generate_product(rng, revision):
    prices = ["1.005", "-1,005", " 007 "]
    prices += ["1e3", "$1", ".5", "1.", "1\n", "9999999999.995", "", None]
    return revision | {
        "product_name": rng.choice(CODES),
        "category": rng.choice(CODES),
        "price_text": rng.choice(prices),
    }


def _generate_payment(rng, payment_id):
    return {
        "payment_id": payment_id,
        "order_id": rng.maybe(rng.key(220)),
        "product_id": rng.maybe(rng.key(70)),
        "amount": rng.choice(AMOUNTS),
        "pay_method": rng.choice(CODES),
        "paid_at": rng.any_moment(),
        "ingested_at": rng.moment(),
    }


def _generate_feed_line(rng, line_id):
    def fuzz(valid_value, *edge_cases):
        return valid_value if rng.random() < 0.75 else rng.choice(edge_cases)

    feed = rng.one_of("orders", "orders", "payments", "payments", "Orders")
    amount = fuzz("-12.5", "1.234", "12345678901", "", " 1", "1,5", "٣")
    day = fuzz("29-02-2024", "01-01-0000", *DATE_TEXTS)
    if feed == "payments":
        ids = [
            fuzz(f"0{rng.key(60)}", "-1", "1" * 19, '"7"', ' "7"', "") for _ in range(2)
        ]
        long_memo = '"' + '""x' * 5000 + '"'
        memo = rng.one_of(
            "", '""', '"a,""b"""', " é ", '"open', 'a"b', "a,b", long_memo
        )
        header = "payment_id,order_id,amount,paid_date,memo"
        text = fuzz(",".join([*ids, amount, day, memo]), header, header + " ", "")
    else:
        ids = [
            fuzz(rng.key(60), None, "1", 1.0, True, 2**63, -(2**63), [1])
            for _ in range(2)
        ]
        fields = rng.members(
            order_id=ids[0],
            customer_id=ids[1],
            total=fuzz(amount, 1),
            order_date=day,
            É={"a": 1},
        )
        text = rng.json_text(fields)
    metadata = {
        "feed_name": feed,
        "file_name": f"{feed}/{rng.key(9)}",
        "ingested_at": rng.moment(),
    }
    return {"line_id": line_id, "line_text": text, **metadata}


def _generate_catalog_entry(rng, entry_id):
    pairs = [
        ("a", "int"),
        ("a", "text"),
        ("A", "int"),
        (None, "a"),
        ("a", None),
        (None, None),
    ]
    columns = [
        None,
        *({"column_name": name, "data_type": dtype} for name, dtype in pairs),
    ]
    return {
        "entry_id": entry_id,
        "environment": rng.one_of("prod", "preprod", "preprod", "Prod"),
        "catalog_name": f"c{rng.key(12)}",
        "schema_name": f"s{rng.key(5)}",
        "table_name": rng.one_of("shops", "shops", "Shops", "shops ", "sh%", "it's"),
        "column_defs": rng.maybe(rng.some(columns, 3)),
        "refreshed_at": rng.any_moment(),
    }


def _generate_run(rng, run_id):
    return {
        "run_id": run_id,
        "workflow_id": rng.key(5),
        "workflow_kind": rng.one_of("reload", "reload", "lookup", "lookup", "session"),
        "interval_minutes": rng.one_of(5, 5, 5, 60, 0, -5, None, MAX_INT),
        "logical_date": rng.maybe(rng.any_moment(), 0.3),
        "execution_date": rng.maybe(rng.any_moment(), 0.3),
        "started_at": rng.moment(),
    }


def _generate_call(rng, call_id):
    def generate_result():
        events = rng.one_of(None, "[]", {"event": "row"}, *[rng.some(EVENTS, 5)] * 6)
        return rng.one_of(
            None, 1, *[rng.members(error=rng.choice(ERROR_VALUES), events=events)] * 8
        )

    statuses = [
        None,
        {},
        {"id": 1},
        {"status": "done"},
        {"status": " Ok"},
        {"status": 1},
        "x",
        [1],
    ]
    body = rng.members(
        executed_query=rng.choice(statuses),
        executedQuery=rng.choice(statuses),
        results=rng.one_of(
            None,
            {"error": 1},
            *[[generate_result() for _ in range(rng.randint(0, 3))]] * 8,
        ),
    )
    entries = [
        None,
        (None, "x"),
        ("Launch_Date", "x"),
        ("launch_date", None),
        ("é", 'a"\\\n😀'),
    ]
    entries += [("launch_date", text) for text in DATE_TEXTS + DATE_TEXTS[:1] * 8]
    entries += [
        ("tableName", name) for name in ("shops", "sh%", "it's", "nothing", None)
    ]
    entries += [("floor", "5"), ("floor", "many")]
    headers = [
        ("X-Request-ID", "r1"),
        ("x-request-id", ""),
        ("x-request-id", None),
        (None, "v"),
    ]
    urls = [
        None,
        "",
        "a.b/c",
        "https:///x",
        "http://u:p@q@A.B:80/x",
        "s://h?x=a@b",
        "x://h#://y",
    ]
    return {
        "call_id": call_id,
        "run_id": rng.maybe(rng.key(220)),
        "try_number": rng.randint(1, 2),
        "org_id": rng.key(4),
        "environment": rng.one_of(None, "PROD", *["prod", "preprod"] * 5),
        "sql_query_id": rng.one_of(None, "Reload", *SAVED_QUERY_TEXTS, *["reload"] * 4),
        "params": rng.maybe(params(*rng.some(entries, 3))),
        "url": rng.choice(urls),
        "started_at": rng.moment(),
        "elapsed_ms": rng.one_of(
            None, -1, 0, 1, 1500, 300_000, rng.randint(1, 999_999), MAX_INT
        ),
        "http_code": rng.one_of(None, 199, 299, 300, 500, *[200] * 10),
        "headers": rng.maybe(
            [
                {"header_name": name, "header_value": value}
                for name, value in rng.some(headers, 2)
            ]
        ),
        "body": rng.maybe(rng.json_text(body)),
    }


def _generate_polls(rng, job_id):
    statuses = ["PENDING"] * 6 + ["RUNNING"] * 6
    statuses += ["DONE", "CANCELLING", "error", "RUNNING ", 1, None]
    attempts = (
        range(-1, 150) if job_id == 1 else rng.sample([0, 1, 2, 3, 59, 60, 61], 3)
    )
    for attempt in attempts:
        url = rng.one_of(None, "", 7, {"connect_url": "x"}, " ", "sc://job.example")
        payload = rng.json_text(
            rng.members(status=rng.choice(statuses), connect_url=url)
        )
        yield {
            "job_id": job_id,
            "attempt": attempt,
            "run_id": rng.key(40),
            "cluster_name": f"cluster {rng.key(12)}",
            "polled_at": rng.moment(),
            "payload": rng.maybe(payload, 0.03),
        }


def _generate_tasks(rng, run_id):
    names = [
        "create",
        *(f"t{n}" for n in range(40 if run_id == 1 else rng.randint(0, 5))),
    ]
    names += rng.some(["teardown"], 1)
    for position, name in enumerate(names):
        upstream = names[position - 1 : position]
        if run_id != 1:
            candidates = names[:position] if rng.random() < 0.85 else names
            upstream = rng.maybe(upstream + rng.some([None, "lost", *candidates], 3))
        yield {
            "run_id": run_id,
            "task_name": name,
            "stage_name": rng.one_of(None, "a", "a", "A"),
            "upstream_tasks": upstream,
            "task_state": rng.one_of(
                None, "failed", "Failed", "success", "success", "success"
            ),
            "started_at": rng.maybe(rng.moment()),
            "ended_at": rng.maybe(rng.moment()),
        }

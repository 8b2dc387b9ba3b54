"""Randomized comparison of the merges with their DuckDB statement.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import diff, normalize, spark_rows
from patronage.config import DUMP_CLOCK
from patronage.jobs import quality as quality_jobs
from patronage.plans import quality

AS_OF = DUMP_CLOCK.as_of

dates = st.one_of(st.none(), st.integers(-800, 40).map(lambda d: AS_OF + dt.timedelta(days=d)))
amounts = st.one_of(st.none(), st.integers(-500, 50000).map(lambda c: Decimal(c).scaleb(-2)))

ORDER_TYPES = [
    ("order_id", pa.int64()), ("customer_id", pa.int64()), ("order_date", pa.date32()), ("status", pa.string()),
    ("total_amount", pa.decimal128(12, 2)),
]
ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2)"


def arrow(rows, types):
    cols = list(zip(*rows)) if rows else [[] for _ in types]
    return pa.table({name: pa.array(list(col), type=t) for (name, t), col in zip(types, cols)})


CHANGE_TYPES = ORDER_TYPES + [("updated_at", pa.timestamp("us"))]
CHANGE_SCHEMA = ORDER_SCHEMA + ", updated_at timestamp_ntz"
change_times = st.one_of(st.none(), st.integers(0, 3).map(lambda h: dt.datetime(2026, 1, 1, h)))
change_rows = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.integers(1, 3)), dates,
    st.sampled_from(["new", "shipped", None]), amounts, change_times,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change_rows, min_size=0, max_size=25))
def test_merge_matches_statement(spark, rows):
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    got = spark_rows(quality.latest_rows(changes, "order_id"))
    con = duckdb.connect()
    con.register("crm_orders", arrow(rows, CHANGE_TYPES))
    want = Counter(tuple(normalize(v) for v in r) for r in con.execute(quality_jobs.MERGE_ORDER_CHANGES_SQL).fetchall())
    assert got == want, diff(got, want)

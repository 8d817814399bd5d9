"""Property: a sequence of keyed upserts leaves what a dictionary update
keyed by identity would, with the later delivery winning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.tables import read_table, upsert_by_key

SCHEMA = "k bigint, v int, file_date string, part bigint"
DATES = ["2021-03-21", "2021-03-28", "2021-04-04"]

deliveries = st.lists(
    st.dictionaries(st.integers(0, 12), st.integers(0, 5), max_size=8),
    min_size=1, max_size=3)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=deliveries, order=st.permutations([0, 1, 2]))
def test_upserts_equal_a_dict_update(spark, batches, order):
    from paddock.session import new_workspace

    path = f"{new_workspace(spark, 'prop')}/t"
    expected: dict[int, tuple[int, str]] = {}
    for i in order[:len(batches)]:
        date, rows = DATES[i], batches[i % len(batches)]
        frame = spark.createDataFrame([(k, v, date, k % 3) for k, v in rows.items()], SCHEMA)
        upsert_by_key(frame, path, ["k"], "part")
        for k, v in rows.items():
            if k not in expected or expected[k][1] <= date:
                expected[k] = (v, date)
    got = {}
    if expected:
        got = {r.k: (r.v, r.file_date) for r in read_table(spark, path).collect()}
    assert got == expected

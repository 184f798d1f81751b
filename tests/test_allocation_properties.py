"""Property: allocated usernames are distinct, never taken, of the requested form and independent of partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campuspulse.operators.provisioning import allocate_usernames


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    taken=st.sets(st.integers(min_value=0, max_value=99), max_size=90),
    n_rows=st.integers(min_value=1, max_value=40),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_allocation(spark, taken, n_rows, seed):
    n_rows = min(n_rows, 100 - len(taken))
    if n_rows == 0:
        return
    taken_df = spark.createDataFrame([(f"s{n:02d}",) for n in sorted(taken)] + [("other",)], "username string")
    rows = spark.createDataFrame([(f"student {i}",) for i in range(n_rows)], "name string")
    names = [r.username for r in allocate_usernames(rows, ["name"], taken_df, "s", 2, seed).collect()]
    assert len(names) == n_rows == len(set(names))
    assert all(len(n) == 3 and n[1:].isdigit() and int(n[1:]) not in taken for n in names)
    again = allocate_usernames(rows.repartition(5), ["name"], taken_df, "s", 2, seed).collect()
    assert sorted((r.name, r.username) for r in again) == sorted(
        (r.name, r.username) for r in allocate_usernames(rows, ["name"], taken_df, "s", 2, seed).collect()
    )

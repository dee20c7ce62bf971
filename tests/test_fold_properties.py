"""Property tests of the upsert fold: random stored rows and batches against the batch-by-batch version."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cirrus.operators.merge import fold_batches
from cirrus.schemas import OPTIONAL_COLUMNS, TABLE_COLUMNS
from tests.test_merge import _same, _sortkey, brute_force, row, spark_fold

cities = st.sampled_from([1, 2, 3, None])
hours = st.sampled_from([0, 3, 6, None])
temps = st.sampled_from([0.0, 1.5, 2.0, 9.0])
winds = st.sampled_from([None, 1.0, float("nan")])


def rows_of(draw_city, draw_hours, load_h):
    return st.lists(st.builds(lambda c, h, t, w: row(c, h, t, load_h=load_h, wind=w), draw_city, draw_hours, temps, winds),
                    max_size=6)


batch = st.tuples(
    st.integers(min_value=1, max_value=3).flatmap(lambda lh: rows_of(cities, hours, lh)),
    st.sets(st.sampled_from(OPTIONAL_COLUMNS)).map(lambda absent: set(OPTIONAL_COLUMNS) - absent),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(current=rows_of(cities, hours, 0), batches=st.lists(batch, min_size=1, max_size=3))
def test_fold_equals_batch_by_batch(spark, current, batches):
    cur, all_b = spark_fold(spark, current, batches)
    got = sorted((tuple(r) for r in fold_batches(cur, all_b).collect()), key=_sortkey)
    _same(got, brute_force(current, batches))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(current=rows_of(cities, hours, 0), batches=st.lists(batch, min_size=1, max_size=2))
def test_applying_twice_changes_nothing(spark, current, batches):
    cur, all_b = spark_fold(spark, current, batches)
    once = fold_batches(cur, all_b)
    twice = fold_batches(once, all_b)
    a = sorted((tuple(r) for r in once.collect()), key=_sortkey)
    b = sorted((tuple(r) for r in twice.select(*TABLE_COLUMNS).collect()), key=_sortkey)
    _same(a, b)

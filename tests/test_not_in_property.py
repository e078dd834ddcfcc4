"""Null-aware exclusion against a brute-force statement of SQL NOT IN, on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortcast.operators.buyers import exclude_buyers

ids = st.lists(st.one_of(st.none(), st.integers(-3, 6)), max_size=8)


def _not_in(candidates, buyers):
    """SQL three-valued `c NOT IN (buyers)`: keep only rows where it is TRUE."""
    kept = []
    for c in candidates:
        if not buyers:
            kept.append(c)
        elif c is None or None in buyers:
            continue
        elif c not in buyers:
            kept.append(c)
    return kept


def _key(v):
    return (v is None, v if v is not None else 0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(candidates=ids, buyers=ids)
def test_exclusion_matches_sql_not_in(spark, candidates, buyers):
    c = spark.createDataFrame([(v,) for v in candidates], "push_id bigint")
    b = spark.createDataFrame([(v,) for v in buyers], "push_id bigint")
    got = [r.push_id for r in exclude_buyers(c, b, null_aware=True).collect()]
    assert sorted(got, key=_key) == sorted(_not_in(candidates, buyers), key=_key)
    plain = [r.push_id for r in exclude_buyers(c, b, null_aware=False).collect()]
    expected_plain = [v for v in candidates if v is None or v not in buyers]
    assert sorted(plain, key=_key) == sorted(expected_plain, key=_key)

"""Every query with reference SQL returns the same rows as that SQL, at sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from latencylens.plans import incident_jobs, jobs, reports, streams, workflows
from latencylens.plans.reference_sql import reference_sql

from compare import duck_result, mismatches

SQL = reference_sql()
ONLY = os.environ.get("ONLY_QUERIES")


def job_for(name: str):
    for module in (jobs, reports, incident_jobs, streams, workflows):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in SQL if not ONLY or n in ONLY.split(",")))
def test_query_matches_reference_sql(spark, data_root, name, dataset):
    folder = os.path.join(data_root, dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    got = job_for(name)(spark, folder).toPandas()
    want = duck_result(folder, SQL[name])
    bad = mismatches(got, want)
    assert not bad, f"{name}: {len(bad)} mismatches, e.g. {bad[:3]}"

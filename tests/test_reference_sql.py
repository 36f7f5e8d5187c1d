"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from lendwise.plans import extract_jobs as X
from lendwise.plans import ingest as I
from lendwise.plans import model_jobs as M
from lendwise.plans import score_jobs as S
from lendwise.plans import state_jobs as ST
from lendwise.plans.oracles import REFERENCE_SQL
from tests.compare import duck, rows_equal
from tests.conftest import data_dir



def _jobs_of(module):
    return {
        n: f for n, f in vars(module).items()
        if n in REFERENCE_SQL and callable(f) and getattr(f, "__module__", None) == module.__name__
    }


JOBS = {**_jobs_of(X), **_jobs_of(S), **_jobs_of(ST), **_jobs_of(M), **_jobs_of(I)}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, name, scale):
    base = data_dir(scale)
    con = duck(base)
    ok, msg = rows_equal(JOBS[name](spark, base), con, REFERENCE_SQL[name])
    assert ok, f"{name} at {scale}: {msg}"

"""Check every job that has a SQL equivalent against that query on typical, edge-case and empty tables."""

import importlib
import pkgutil

import pytest

from quotemill import plans, streaming
from quotemill.plans import presets
from quotemill.session import run_concurrently
from tests.support import assert_same_rows, run_sql


def pair_jobs_with_sql():
    """Pair each statement ``NAME`` in a module ``x_sql`` with the job ``name`` in ``x``, or with its preset."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
                job_module = importlib.import_module(module.name.removesuffix("_sql"))
                for name, statement in vars(
                    importlib.import_module(module.name)
                ).items():
                    if name.isupper() and not name.startswith("_"):
                        job = getattr(
                            presets, name.lower(), getattr(job_module, name.lower())
                        )
                        yield pytest.param(job, statement, id=name.lower())


@pytest.mark.parametrize(("job", "statement"), list(pair_jobs_with_sql()))
def test_job_matches_reference_sql(
    spark, cluster_like, medium_data, awkward_data, empty_data, job, statement
):
    def assert_matches_sql(session, data_dir):
        expected = run_sql(statement, data_dir)
        assert_same_rows(job(session, data_dir), expected)
        return len(expected)

    typical_count, edge_case_count, _ = run_concurrently(
        spark,
        lambda: assert_matches_sql(spark, medium_data),
        lambda: assert_matches_sql(cluster_like, awkward_data),
        lambda: assert_matches_sql(spark, empty_data),
    )
    assert typical_count > 0 and edge_case_count > 0

"""Every job that has reference SQL must return the same rows as DuckDB over the same tables."""

import importlib

import pytest

from tests.compare import assert_same


def test_experiment_statistics(spark, con, root):
    from cartwheel.plans import experiments as E

    assert_same(E.t_test(spark, root).drop("p_value"), con, E.T_TEST_STATISTICS_SQL)
    assert_same(E.levene_test(spark, root).drop("p_value"), con, E.LEVENE_STATISTICS_SQL)

"""Equal folds, and the choice of the number of factors."""

import threading
from flickfactor.plans.training import _side_by_side, choose_factor_count


def test_choice_of_factor_count(spark, sf0001):
    rows = choose_factor_count(spark, sf0001, counts=(4, 8), folds=2, epochs=1).collect()
    assert {r.n_factors for r in rows} == {4, 8} and len({r.n for r in rows}) == 1
    assert [r.n_factors for r in rows if r.chosen] == [min(rows, key=lambda r: (r.rmse, r.n_factors)).n_factors]


def test_compared_models_are_fitted_side_by_side(spark):
    both = threading.Barrier(2, timeout=60)  # breaks unless two fits run at once

    def fit(case):
        both.wait()
        return spark.range(case).count()

    assert _side_by_side(spark, fit, [3, 4]) == [3, 4]

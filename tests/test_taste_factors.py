"""Taste factors on made-up residuals with a planted pattern."""

import numpy as np

from ratewise.operators.factors import fit_taste_factors


def test_factors_predict_pairs_that_were_held_back(spark):
    # Users and films of the same parity like each other; ids do not fit in 32 bits.
    big = 2**40
    pairs = [(big + u, big + i, 1.0 if (u + i) % 2 == 0 else -1.0) for u in range(20) for i in range(16)]
    held_back = pairs[::7]
    known = [p for p in pairs if p not in held_back] + [(None, big, 1.0), (big, big + 1, None)] + pairs[1:2]
    got = fit_taste_factors(spark.createDataFrame(known, "user_id long, item_id long, residual double"), rank=2).collect()
    factors = {(r["kind"], r["id"]): np.array(r["factors"]) for r in got}
    assert len(got) == len(factors) == 36
    for user, item, residual in held_back:
        assert abs(factors["user", user] @ factors["item", item] - residual) < 0.3


def test_no_residuals_give_no_factors(spark):
    assert fit_taste_factors(spark.createDataFrame([], "user_id long, item_id long, residual double")).count() == 0

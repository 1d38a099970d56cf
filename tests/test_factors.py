"""Alternating least squares: the factors of Spark's own fit, and small messages for items that everyone has rated."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.operators.recommend import fit_als


def test_null_ratings_are_refused(spark):
    ratings = spark.createDataFrame([(1, 1, 5.0), (2, 1, None)], "user_id long, movie_id long, rating double")
    with pytest.raises(Exception, match="null"):
        fit_als(ratings, rank=2, max_iter=1)

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tablecraft.operators.rank_correlation import rank_corr_matrix
from tablecraft.plans.sales.analysis import rank_correlations
from tests.support import (
    INF,
    NAN,
    assert_rows,
    session_settings,
    get_forced_split_settings,
)


def reference_rank_correlations(pdf):
    for a, b in product(pdf.columns, repeat=2):
        both_finite = np.isfinite(pdf[a]) & np.isfinite(pdf[b])
        x, y = (pdf[name][both_finite].rank().to_numpy() for name in (a, b))
        x_signs, y_signs = (np.sign(ranks[:, None] - ranks).ravel() for ranks in (x, y))
        if x_signs.any() and y_signs.any():
            tau = x_signs @ y_signs / np.sqrt((x_signs @ x_signs) * (y_signs @ y_signs))
            yield a, b, len(x), np.corrcoef(x, y)[0, 1], tau
        else:
            yield a, b, len(x), None, None


@pytest.mark.parametrize("band_cells", [7, 1_000])
def test_rank_corr_matrix_matches_brute_force_reference(spark, table, band_cells):
    rng = np.random.default_rng(3)
    continuous = rng.normal(size=150)
    columns = {
        "smooth": continuous,
        "tied": np.round(rng.normal(size=150) - continuous),
        "odd": rng.choice([0.0, -0.0, 0.0, 2.0, -5.0, INF, NAN], 150),
        "flat": np.ones(150),
        "void": np.full(150, NAN),
    }
    df = table(zip(*columns.values()), ", ".join(f"{name} double" for name in columns))
    with session_settings(spark, get_forced_split_settings(band_cells)):
        assert_rows(
            rank_corr_matrix(df, list(columns)),
            reference_rank_correlations(pd.DataFrame(columns)),
        )


def test_sales_rank_correlations_match_brute_force_reference(spark, sample_dir):
    sales_pdf = pd.read_parquet(f"{sample_dir}/property_sales.parquet").drop(
        columns="unique_id"
    )
    expected = reference_rank_correlations(sales_pdf.select_dtypes("number"))
    assert_rows(rank_correlations(spark, sample_dir), expected)

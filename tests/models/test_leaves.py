import tracemalloc

import numpy as np
import pytest

from tablecraft.models.histograms import NODE_DTYPE, leaves


@pytest.mark.parametrize(
    "kind, order", [(np.uint8, "C"), (np.uint8, "F"), (np.float32, "C")]
)
def test_leaf_assignment_peak_memory_is_under_twice_output_size(kind, order):
    values = (
        np.random.default_rng(37)
        .integers(32, size=(400_000, 6))
        .astype(kind, order=order)
    )
    # A right-skewed tree: each level splits on the next feature, sending values <= 5 to a leaf.
    tree = np.zeros(13, NODE_DTYPE)
    tree["left"][:12:2], tree["feature"][:12:2], tree["threshold"] = (
        range(1, 13, 2),
        range(6),
        5,
    )
    tracemalloc.start()
    leaf_indices = leaves(tree, values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    goes_left = values <= 5
    np.testing.assert_array_equal(
        leaf_indices, np.where(goes_left.any(1), 2 * goes_left.argmax(1) + 1, 12)
    )
    assert peak_bytes < 2 * leaf_indices.nbytes

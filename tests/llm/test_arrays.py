from itertools import product

import numpy as np
import pytest

from tripledger.llm.arrays import mix64, rolling_hash, rolling_min


def test_rolling_hash_has_no_collisions_across_window_widths():
    symbols = mix64(np.arange(1, 4, dtype=np.uint64))
    windows = [
        window for width in range(1, 8) for window in product(symbols, repeat=width)
    ]
    hashes = {rolling_hash(np.array(window), len(window)).item() for window in windows}
    assert len(hashes) == len(windows)


@pytest.mark.parametrize("width", [1, 2, 3, 5, 32, 50])
def test_rolling_hash_and_min_are_position_independent(width):
    values = mix64(np.arange(120, dtype=np.uint64))
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    assert rolling_hash(values, width).tolist() == [
        rolling_hash(w, width).item() for w in windows
    ]
    assert rolling_min(values, width).tolist() == [window.min() for window in windows]

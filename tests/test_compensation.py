import numpy as np
import pytest

from quarry.functions.distributions import f_sf


def test_f_tail_values():
    # F(1, d) tail equals the two-sided t tail; F(1, 10) at 4.9646 is about 0.05.
    assert f_sf(4.9646027, 1, 10) == pytest.approx(0.05, abs=1e-6)
    assert f_sf(1.0, 5, 5) == pytest.approx(0.5, abs=1e-9)

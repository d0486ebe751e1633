"""Previous-row logic on a stream whose rows arrive out of order."""

import os

import pytest

from helpers import rows_of
from tributary.plans import scenarios


@pytest.mark.parametrize("folder, slices", [("sf0.001", 3), ("sf0.01", 1)])
def test_samples_in_mixed_order_give_the_batch_result(spark, data_dir, folder, slices):
    root = os.path.join(data_dir, folder)
    want = scenarios.pointer_velocity(spark, root).where("server_time is not null").collect()
    assert rows_of(scenarios.pointer_velocity_stream(spark, root, slices=slices).collect()) == rows_of(want)

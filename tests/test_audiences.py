from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from roomtide.operators import audiences
from roomtide.plans import offers
from tests.support import deliver, to_pandas


def test_lookalike_audiences_are_empty_without_valid_usage(spark, data_dir):
    deliver(
        data_dir,
        service_usage=[{"service": "kids_club", "strength": 0.0}, {"service": None}],
    )
    assert offers.lookalike_audiences(spark, data_dir).collect() == []

import datetime as dt
import math
import os

import pytest

from galecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "galecast-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def normalize(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        # 12 significant digits: libm results may differ in the last bits
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def canonical(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)

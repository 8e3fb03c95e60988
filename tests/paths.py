import os

import pytest


def data_root() -> str:
    """Folder holding the sample data sets (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root

"""Where the tests find their data sets."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]

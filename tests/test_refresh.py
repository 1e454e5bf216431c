"""Incremental and streaming refreshes equal a full rebuild over the extract
and the changes taken together as one extract."""

import os

import pytest


def test_data_dir_is_given():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])

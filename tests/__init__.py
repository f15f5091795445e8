"""Test suite. TEST_DATA_DIR points to the directory of source tables for each scale factor."""

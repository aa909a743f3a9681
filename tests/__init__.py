"""Library tests. ``TEST_DATA_DIR`` points to the folder that contains the sample tables."""

"""I/O for named tables, scratch space, small documents and model files."""

"""Data sources and storage for samples. Paths may be any Hadoop-compatible URI."""

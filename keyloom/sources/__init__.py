"""Readers and writers: table schemas, text, delimited and landed lines, SequenceFiles, Parquet, shared folders."""

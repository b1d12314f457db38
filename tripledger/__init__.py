"""Spark jobs that aggregate raw trip records into a curated daily table, plus supporting pipelines."""

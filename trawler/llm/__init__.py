"""Preparing text corpora for language-model training, as Spark jobs.

One module per operation; ``queries`` holds ready-to-run jobs over a folder
of Parquet tables. Nothing else in trawler imports this subpackage.
"""

"""Read-only reports.

Each report has a DataFrame transformation, for rides from any source, and a predefined query that takes
``(spark, data_dir)``. Unless stated otherwise, duplicate rows are counted, labels must match exactly and
null is a valid key.
"""

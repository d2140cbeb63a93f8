"""DataFrame-in, DataFrame-out operators that are independent of storage.

An ``encounters`` argument is any DataFrame with one row per cohort encounter: the result of
``cleaning.build_cohort`` or the stored cleaned table. Missing derived fields are computed on demand.
"""

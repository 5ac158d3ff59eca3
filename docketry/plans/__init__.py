"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

All other arguments have defaults. Where a job's result can be expressed in SQL, a ``.sql`` file of
the same name next to the job holds the reference query, and the tests check that the two match.
"""

"""Named jobs: each reads the input tables under a base folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir) -> DataFrame``; parameters
such as the dashboard day or the consumer group are keyword arguments with
the production defaults.
"""

"""martlake: supermarket data jobs on Spark.

Loyalty tiers and birthday vouchers, order ingest and bulk order changes,
flash / combo / member promotions, stock tracking and replenishment, sales
reports, reconciliation audits and Structured Streaming stock feeds.

Every job is a function from DataFrames to DataFrames built from Spark's own
relational operators, so Catalyst prunes columns, pushes filters into the
Parquet scans and chooses join strategies at runtime.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_code_with_functions() -> None:
    """Pickle this package's functions by value when they run in Python workers.

    Pandas UDFs and stateful functions defined here then reach executors with
    their code, so the package need not be installed on every worker.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_functions()

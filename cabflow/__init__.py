"""cabflow: batch and streaming pipelines for metered taxi-trip deliveries on Spark.

Monthly trip files land with drifting schemas; cabflow aligns them into a
bronze table, cleans them into silver, publishes gold marts one partition at
a time, profiles the raw feed and reports data-quality violations.  Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes, pushes down and plans the work.
"""

__version__ = "0.1.0"

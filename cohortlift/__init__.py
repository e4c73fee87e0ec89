"""cohortlift: cohort propensity scoring on Apache Spark.

From raw wallet feeds to ranked campaign audiences: feed cleaning and merging,
cohort building, a class-balanced boosted-tree model, ranking, reports and
streaming aggregates, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"

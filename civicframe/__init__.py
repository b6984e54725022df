"""civicframe: Spark-native cleaning, profiling and feature jobs for election filings.

The package turns raw exports of a municipal election (candidate filings, asset
declarations and council seat counts) into analysis tables: cleaned candidates,
per-candidate wealth, the candidacy table and demographic cohort rates, plus the
profiling, outlier, distribution and feature-encoding reports built on them.

Every operator is a plain function from DataFrame to DataFrame (or Column to
Column) built from Spark SQL expressions, so Catalyst plans and distributes the
work; no row-at-a-time Python runs in the hot path.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

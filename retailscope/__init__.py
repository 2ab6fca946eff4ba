"""retailscope: customer-behaviour analytics on Spark.

Validates customer profiles and interaction events against a dataset
contract, curates them into partitioned rollups and SQL tables, reports on
revenue, churn, regional service burden and event funnels, keeps keyed cell
records for bulk upsert and lookup, segments customers with K-Means, and
generates synthetic event tables of any size.

Every job is a DataFrame / Spark SQL / MLlib plan; see ``README.md``.
"""

__version__ = "0.1.0"

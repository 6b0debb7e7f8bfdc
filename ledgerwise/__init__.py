"""ledgerwise: order data-quality auditing, cleaning and customer lifetime value on Spark.

The library turns three raw extracts of a shop's order system (customer records,
order records and daily exchange rates) into a cleaned customer dimension and a
US-dollar order fact table, audits the raw data for defects, and reports on
customers, cohorts and revenue. Every operator is a function of DataFrames built
from Spark's own expressions, so the same code runs in local mode and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

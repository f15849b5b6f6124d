"""steelyard: inventory, sales and demand-forecasting jobs for a fabrication shop, on Spark.

The package turns the shop's raw tables (material catalogue, stock ledger,
customers, projects, sales, staff, accounts and logs) into the figures the
business works from: monthly demand panels, a pooled linear demand forecast
with reorder quantities, dashboard counts, commissions, display reports,
validated batches of changes and stream-maintained balances.

Every operator is a function from DataFrames to a DataFrame, so jobs compose
with ``DataFrame.transform`` and run unchanged from a laptop to a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

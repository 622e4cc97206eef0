"""cohortlens: customer segmentation analytics for marketplace order data on Spark.

The package turns raw order tables (purchases, items, payments, reviews, buyers,
products, sellers) into an order summary, point-in-time customer features, RFM
scores and k-means segments, and measures how those segments age as new orders
arrive.  Every operator takes and returns Spark DataFrames; model fits use
Spark MLlib or aggregate expressions, so the work runs distributed.
"""

__version__ = "0.1.0"

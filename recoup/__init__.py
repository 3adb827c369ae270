"""Lost-business and win-back analytics on Spark.

From sales lines, delivery points, customer locations, addresses and the product
catalog, the library finds (location, pack) pairs whose recent spending fell
below their long-run rate, sizes the shortfall, scores each case on revenue,
growth, frequency, recency and cadence, compares the price paid with the country
average and turns the result into graded lead lists per brand.

Every step is a DataFrame function built from Spark's own operators; the jobs in
``recoup.plans`` read a folder of tables and run the steps end to end.
"""

from recoup.config import WinbackConfig

__all__ = ["WinbackConfig"]

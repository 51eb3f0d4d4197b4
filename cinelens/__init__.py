"""cinelens: report and data-quality jobs for a film and television catalogue, on Spark.

The catalogue has four tables (titles, people, credits, ratings), a feed of rating
refreshes and raw tab-separated deliveries. Every job is a lazy DataFrame function:
it takes DataFrames (or a session and a folder), returns a DataFrame, and leaves
execution, caching and output to the caller or to an explicit writer step.
"""

from cinelens.sources.catalog import Catalog, load_catalog

__all__ = ["Catalog", "load_catalog"]

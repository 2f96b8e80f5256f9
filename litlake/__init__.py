"""litlake: a layered literacy-data lake built on Spark DataFrames.

Raw (bronze) copies of batch sources and of the student event stream are
validated and enriched into a clean (silver) layer, then published as
year-partitioned analytic (gold) tables that compare municipal literacy
rates with official goals.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]

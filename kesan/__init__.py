"""kesan: event-feedback survey analytics on Spark.

Survey response sheets with a different header row each are harmonised into
one response table, enriched, masked, deduplicated and standardised by
configurable rules, stored as per-event zones, and modelled into a star
schema with a reporting view. Every step is a DataFrame -> DataFrame or
Column -> Column operator built from Spark's own expressions.
"""

__version__ = "0.1.0"

"""nightledger: a Spark-native listing-night analytics engine.

It turns raw short-stay lodging data (listings, nightly calendars, review
events and amenity change logs) into a checked fact table with one row per
listing and night, using DataFrame operators that Catalyst plans and Spark
runs across a cluster.
"""

__version__ = "0.1.0"

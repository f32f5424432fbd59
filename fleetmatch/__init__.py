"""fleetmatch: ride-hailing driver recommendation and fleet analytics on Spark.

Given a fleet of drivers and a table (or stream) of riders or ride requests,
fleetmatch finds candidate drivers with a spatial join, scores them on
distance, vehicle preference, rating, congestion and urgency, keeps each
rider's best few and produces reports and exports, all as DataFrame
transformations.
"""

__all__ = ["profile"]

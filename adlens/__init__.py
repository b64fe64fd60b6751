"""adlens: rule-based ad targeting over changelogs, on Apache Spark.

From keyed changelogs of client profiles, targeting rules, ads and ad
partners, adlens works out which ads each client may see, by city, country,
sex and age: as a current snapshot, as a point-in-time replay of every
client ping, or continuously with Structured Streaming. Every job is a
DataFrame plan built from Spark built-ins.
"""

__version__ = "0.1.0"

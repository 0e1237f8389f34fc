"""tillroll: retail invoice analytics on Spark.

Landed invoice lines are typed and cleaned, modelled as a star schema, reported
by product, customer and month, scored by recency, frequency and spend, and
mined for association rules.  Every step is a DataFrame-to-DataFrame function,
so a job is a chain of ``DataFrame.transform`` calls that Catalyst plans as a
whole.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""loanlake: a layered (Bronze / Silver / Gold) loan-data engine on Spark.

Raw CSV feeds are ingested with lineage into a Bronze table, refined by a
generic cleaning pass into Silver tables, and turned into credit-risk marts
(monthly cohort metrics and each loan's current state) plus data-quality
summaries.  Everything is expressed with the DataFrame API and Structured
Streaming so Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"

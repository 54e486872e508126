"""churnkit: subscription-churn analytics as Spark DataFrame jobs.

The library turns the raw tables of a music-subscription service (members,
billing transactions, daily listening logs, churn labels and the list of users
to score) into one feature row per user, profiles those features, derives churn
labels from billing history, and trains, compares and applies churn
classifiers with Spark ML.

Every operator is a function from DataFrames to a DataFrame, so Catalyst can
optimise whole jobs (pruning, pushdown, partial aggregation) and a job scales
with the cluster rather than with one machine's memory.
"""

__version__ = "0.1.0"

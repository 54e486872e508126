"""DataFrame operators of the churn study: feature blocks, labels, lookups."""

"""Model preparation and churn classifiers on Spark ML.

Fitted state (component loadings, scaling, channel levels, encodings,
classifiers) lives in persistable Spark ML stages and is always fitted on
training rows only; only model-sized state (a few means, a 6x6 covariance
matrix, a level list) ever reaches the driver.
"""

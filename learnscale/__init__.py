"""learnscale: learning-curve analytics on Spark.

Build training tables from screening responses and feature tables, draw
reproducible splits and nested training subsets, train and score MLlib
models per subset, collect run and tuning scores, and fit power laws to every
learning curve to compare models and estimate what more data would buy.
"""

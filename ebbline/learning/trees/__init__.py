"""Boosted trees and regression forests that train in few passes over distributed data.

MLlib runs a Spark job per level, per tree and per fit, which is too slow for hyperparameter search.
"""

"""Linear, ridge, lasso and polynomial regression, with hyperparameter tuning and diagnostics.

Features and labels are column names or SQL expressions, such as ``dummies[3]``. All work that scales with the
row count runs in Spark tasks, which return only aggregates whose size depends on the number of features.
"""

"""Spark ML models for ranking follow-up lists and forecasting usage.

Each model module has a ``train_*`` function that saves a model to the warehouse, an inference
function that applies it, and a ``backtest_*`` entry point that runs both as of a past month and
returns predictions alongside actuals. No data from after that month leaks into a prediction.
"""

"""DataFrame -> DataFrame operators: dimension, cleaning, profiling, series,
features, forecasting, evaluation and reports."""

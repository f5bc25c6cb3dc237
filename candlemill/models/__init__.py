"""Statistical and forecasting models, distributed with Spark and computed per task with NumPy."""

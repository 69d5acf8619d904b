"""Models trained on historical data. Training runs in Spark; only coefficients reach the driver."""

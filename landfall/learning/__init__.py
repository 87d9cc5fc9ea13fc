"""Statistical models fitted from counts or sums, so training runs as a Spark aggregation."""

"""Models fitted to the stored series: trends, phases, forecasts, clusters and estimates."""

"""Models trained on the source data, using Spark ML or plain aggregations."""

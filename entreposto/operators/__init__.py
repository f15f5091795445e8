"""Table operators that Spark lacks, composed from joins, aggregations and windows."""

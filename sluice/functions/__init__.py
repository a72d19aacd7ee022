"""Column-level building blocks, all native Spark expressions except the Avro codec."""

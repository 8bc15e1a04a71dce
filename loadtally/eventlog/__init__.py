"""Jobs that read raw Spark event logs."""

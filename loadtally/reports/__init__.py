"""Reports on applications, hosts, stages, errors and load history."""

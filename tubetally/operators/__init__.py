"""DataFrame -> DataFrame operators of the object-counting workload."""

"""Job storage: the cluster's shared workspace and mutable tables."""

"""DataFrame -> DataFrame operators of the fleet engine."""

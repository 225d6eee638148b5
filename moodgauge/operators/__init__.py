"""DataFrame -> DataFrame operators that compose into the service's jobs."""

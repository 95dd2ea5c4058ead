"""lapframe: Spark jobs for motorsport timing and car telemetry."""

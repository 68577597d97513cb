"""Array routines that run inside a Spark task, on a batch or group of bounded size."""

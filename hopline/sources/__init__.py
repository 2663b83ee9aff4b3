"""Sources: a paged REST endpoint as a Spark data source; landed snapshots are read by ``hopline.sinks``."""

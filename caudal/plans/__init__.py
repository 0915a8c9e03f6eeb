"""Jobs of (spark, data folder) that read the named tables and run an operator chain."""

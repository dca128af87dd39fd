"""DataFrame -> DataFrame operators. None collects data to the Spark driver."""

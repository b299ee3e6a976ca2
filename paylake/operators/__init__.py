"""DataFrame -> DataFrame operators of the lakehouse layers and reports."""

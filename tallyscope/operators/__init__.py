"""DataFrame -> DataFrame operators. Built from Spark expressions; no UDFs in the hot path."""

"""I/O for the transaction topic, the Parquet layers and the cluster's shared work directory."""

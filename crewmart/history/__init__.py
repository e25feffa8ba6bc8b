"""Historical analysis of past extracts. The star schema holds only the latest snapshot."""

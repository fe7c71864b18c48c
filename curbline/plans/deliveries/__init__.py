"""Raw CSV deliveries, landed line by line and loaded into typed tables."""

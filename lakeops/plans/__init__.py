"""Composite jobs: the layered inventory run, inventory-table maintenance, keyed trips
tables and hour-partitioned purchases.  Each public job takes a session and the folder
holding the input tables and returns a DataFrame."""

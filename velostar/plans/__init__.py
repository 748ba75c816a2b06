"""Jobs: read a folder of raw tables, write staged and warehouse tables, return results."""

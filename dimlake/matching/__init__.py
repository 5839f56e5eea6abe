"""Error analysis and improved strategies for matching plays to the catalog."""

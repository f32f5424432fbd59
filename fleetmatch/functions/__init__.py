"""Native column expressions for geography and scoring."""

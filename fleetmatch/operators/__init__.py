"""DataFrame -> DataFrame operators: conforming, spatial join, matching, ranking and reports."""

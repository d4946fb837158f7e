"""Writers for the tables the jobs maintain."""

"""Apply later releases of the coffee source to a warehouse incrementally, without a full rebuild."""

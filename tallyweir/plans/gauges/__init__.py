"""Reports on river gauge data: the maximum water level per station and day."""

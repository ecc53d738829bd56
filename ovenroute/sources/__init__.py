"""Source table readers and output table storage."""

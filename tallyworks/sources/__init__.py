"""Input table readers and atomic publishing, so that an interrupted job never leaves partial results."""

"""Fleet-wide reports that identify migration issues and determine migration order before any data is copied."""

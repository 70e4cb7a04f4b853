"""Read-only reports on the feed, the loaders, the event table and shop activity."""

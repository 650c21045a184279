"""Live feeds: parsing, sliding event-time windows, changelog sinks and leaderboards."""

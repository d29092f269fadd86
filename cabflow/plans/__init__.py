"""Jobs: layer loads, the monthly refresh, replays and query entry points."""

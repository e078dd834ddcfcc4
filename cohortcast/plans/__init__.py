"""Campaign rounds, end-to-end runs, reports and multi-day replays."""

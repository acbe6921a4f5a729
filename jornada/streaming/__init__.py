"""Streaming jobs that update tables as files arrive. Results are unaffected by stops, restarts and batch replays."""

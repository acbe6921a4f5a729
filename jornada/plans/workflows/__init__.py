"""Jobs that run several stages in order."""

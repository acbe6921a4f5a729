"""Download planning and processing of downloaded data. This package makes no network calls."""

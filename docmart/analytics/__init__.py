"""Reports on sessions, events, tickets, reviews and recommendations."""

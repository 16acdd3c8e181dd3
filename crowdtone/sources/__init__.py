"""Comment sources: landing zone tables and files, message topics, and replays of stored rows."""

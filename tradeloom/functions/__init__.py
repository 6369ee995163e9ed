"""Native column expressions. None of them raises on bad data or depends on the session's time zone."""

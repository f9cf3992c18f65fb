"""Jobs that consume and monitor the change data capture (CDC) stream."""

"""Compare stop arrival times estimated from GPS with scheduled times."""

"""Readers: every function returns a lazy DataFrame and reads nothing on the driver."""

"""Scan, decode, join and write records in STDF v4, the binary log format of semiconductor testers."""

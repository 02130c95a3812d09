"""Readers and writers: raw readings, page dumps, feature rows, reports, stored graphs and versioned tables."""

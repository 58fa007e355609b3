"""Readers and writers: logs, advertiser lists, CSV, JDBC, staging, history."""

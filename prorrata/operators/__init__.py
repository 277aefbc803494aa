"""DataFrame operators: loads, calendar, billing, statement, reports, checks and
column protection."""

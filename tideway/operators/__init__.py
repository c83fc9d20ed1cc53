"""DataFrame operators: ordered scans, windows, sessions, ranking, joins,
changelogs, lateness and keyed state, each usable on any table with the
right columns."""
